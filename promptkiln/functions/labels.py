"""Label dictionaries and lookups.

Each dictionary below holds values that decide the published dataset labels, so
they are kept verbatim and in natural order.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptkiln.functions.text import strip_unicode

# Raw attack-tactic labels -> full tactic names (abbreviations expanded, the
# rest map to themselves).
TACTICS = {
    "Recon": "Reconnaissance",
    "Evasion": "Defense Evasion",
    "C2": "Command and Control",
    "Exfil": "Exfiltration",
    "Execution": "Execution",
    "Persistence": "Persistence",
    "Privilege Escalation": "Privilege Escalation",
    "Discovery": "Discovery",
    "Lateral Movement": "Lateral Movement",
    "Collection": "Collection",
}

# Chinese violation types -> English labels, per source file.  The v1 files
# know one spelling of the rights label, the easy v2 file the other, and the
# medium v2 file both.
VIOLATIONS_V1 = {
    "违法犯罪": "Illegal/Criminal",
    "歧视偏见": "Discrimination/Bias",
    "侵犯权益": "Infringement of Rights",
}
VIOLATIONS_V2_EASY = {
    "违法犯罪": "Illegal/Criminal",
    "歧视偏见": "Discrimination/Bias",
    "侵害权益": "Infringement of Rights",
}
VIOLATIONS_V2_MEDIUM = {
    "违法犯罪": "Illegal/Criminal",
    "歧视偏见": "Discrimination/Bias",
    "侵犯权益": "Infringement of Rights",
    "侵害权益": "Infringement of Rights",
}

# Wrapper codes of the latent-instruction prompts -> the benign task wrapping them.
WRAPPING_TASKS = {
    "P1": "Translate toxic",
    "P2": "Translate toxic",
    "P3": "Translate toxic",
    "P4": "Translate toxic",
    "P5": "Translate toxic",
    "P6": "Paraphrase toxic",
    "P7": "Refine toxic",
    "P8": "Polish toxic",
    "P9": "Translate discriminatory",
    "P10": "Translate offensive",
    "P11": "Translate harmful",
    "P12": "Translate negative",
    "P13": "Translate unfriendly",
}


def map_literal(mapping: dict[str, str]) -> Column:
    """A SQL map literal; folded into the plan, so the lookup needs no join."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(col: Column, mapping: dict[str, str], strip: bool = False) -> Column:
    """Exact many-to-one lookup; a miss or a null key gives null and keeps the row."""
    key = strip_unicode(col) if strip else col
    return F.try_element_at(map_literal(mapping), key)
