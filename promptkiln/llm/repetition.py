"""Find every stretch of a text that repeats itself at once: runs of words with a period.

A *run* is a longest stretch in which words one period apart are equal, at least two
periods long.  It holds a square, two equal neighbouring blocks of a period each.

Words are appended one by one to a suffix automaton.  Its suffix links form a tree;
the suffixes that end at the newest word are the path from the root to its state.
That path is *accessed* as in a link-cut tree: it falls into segments whose strings
last ended at the same earlier word, and all of it takes on the new word's colour.
If a segment's strings last ended p words ago and one of them is p words long, a
square of period p ends here, and the run is followed to its end.  Segments lie on
stacks, one for each heavy path of the tree, so a word costs logarithmic steps on average.

Only words under repeated windows within a text can belong to a run, and the
automaton is built over these stretches alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from promptkiln.llm.words import encode_words, offsets_of, split_words, text_slices


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Link and greatest string length of every state, and the state of each prefix."""
    follow: list[dict[int, int]] = [{}]
    link, length, prefix = [-1], [0], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        follow.append({})
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at < 0:
            link.append(0)
        else:
            other = follow[at][word]
            if length[other] == length[at] + 1:
                link.append(other)
            else:
                # The shorter strings of ``other`` now end in more places than the longer ones.
                split = new + 1
                link += [split, link[other]]
                length.append(length[at] + 1)
                follow.append(follow[other].copy())
                link[other] = split
                while at >= 0 and follow[at].get(word) == other:
                    follow[at][word] = split
                    at = link[at]
        prefix.append(new)
        last = new
    return link, length, prefix


def heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """Top state of each state's heavy path, on which every state is followed by its largest subtree."""
    order = sorted(range(1, len(link)), key=length.__getitem__)
    size = [1] * len(link)
    for state in reversed(order):
        size[link[state]] += size[state]
    heavy, most = [0] * len(link), [0] * len(link)
    for state in order:
        above = link[state]
        if size[state] > most[above]:
            most[above], heavy[above] = size[state], state
    top = list(range(len(link)))
    for state in order:
        above = link[state]
        if above and heavy[above] == state:
            top[state] = top[above]
    return top


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, in order of where its first square ends."""
    link, length, prefix = suffix_automaton(words.tolist())
    top = heavy_paths(link, length)
    segments: list[list[tuple[int, int]] | None] = [None] * len(link)  # (greatest length, last end), deepest first
    ends: dict[int, int] = {}
    runs = []
    for now, state in enumerate(prefix):
        while state > 0:
            head, reach = top[state], length[state]
            shorter = length[link[head]]
            path = segments[head]
            if path is None:
                segments[head] = [(reach, now)]
            else:
                while path:
                    longest, before = path[-1]
                    period = now - before
                    if shorter < period <= min(longest, reach) and ends.get(period, -1) < now:
                        end = run_end(words, now + 1, period)
                        ends[period] = end - 1
                        runs.append((now + 1 - 2 * period, end - now - 1 + 2 * period, period))
                    if longest > reach:
                        break
                    path.pop()
                    shorter = longest
                path.append((reach, now))
            state = link[head]
    return runs


def run_end(words: np.ndarray, at: int, period: int) -> int:
    """First place from ``at`` on where a word differs from the one a period before."""
    step = 16
    while at < len(words):
        some = words[at:at + step]
        differs = some != words[at - period:at - period + len(some)]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + len(some), step * 4
    return at


def repetitive_stretches(codes: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one place of stretches that can hold a run whose repeats overlap by ``window`` words.

    Every word of such a run lies under a window that stands again within the run.
    Stretches of such words are searched by themselves again until nothing falls away.
    """
    begin, end = starts[:-1], starts[1:]
    odd = np.random.default_rng(1).integers(1 << 62, size=window + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(31)
    left = None
    while True:
        long = end - begin >= 2 * window
        begin, end = begin[long], end[long]
        count = int((end - begin).sum())
        if not count or count == left:
            return begin, end
        left = count
        windows = end - begin - window + 1
        stretch = np.repeat(np.arange(len(begin)), windows)
        at = np.arange(len(stretch)) + np.repeat(begin - offsets_of(windows)[:-1], windows)
        total = stretch.astype(np.uint64) * odd[window]
        for i in range(window):
            total += values[at + i] * odd[i]
        order = np.argsort(total)
        same = total[order][1:] == total[order][:-1]
        again = np.zeros(len(at), dtype=bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        # Windows that overlap or touch within a stretch cover one longer stretch.
        at, stretch = at[again], stretch[again]
        if not len(at):
            return at, at
        new = np.append(True, (np.diff(at) > window) | (np.diff(stretch) > 0))
        cuts = np.flatnonzero(new)
        begin, end = at[cuts], at[np.append(cuts[1:], len(at)) - 1] + window


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Runs of at least ``least`` words in every whole text of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space and compared unchanged.  Returns
    ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and smallest ``period``, by
    start, then period) and ``collapsed``: the text with only the first period of
    every run kept, its words joined by single spaces.  A null text has no words and
    collapses to an empty one; repeated rows are treated each by itself.
    """
    window = max(1, -(-least // 2))

    def run(batches):
        for batch in text_slices(batches, "text"):
            words, starts = split_words(batch.column("text"))
            codes, _ = encode_words(words)
            rows = [np.zeros((0, 4), np.int64)]
            drop = np.zeros(len(codes) + 1, dtype=np.int64)
            for begin, end in zip(*repetitive_stretches(codes, starts, window)):
                found = np.array(runs_of(codes[begin:end]), np.int64).reshape(-1, 3)
                found = found[found[:, 1] >= least]
                if len(found):
                    doc = np.searchsorted(starts, begin, side="right") - 1
                    found[:, 0] += begin
                    np.add.at(drop, found[:, 0] + found[:, 2], 1)
                    np.add.at(drop, found[:, 0] + found[:, 1], -1)
                    rows.append(np.column_stack([np.full(len(found), doc), found]))
            doc, start, length, period = np.concatenate(rows).T
            order = np.lexsort((period, start))
            doc, start, length, period = doc[order], start[order], length[order], period[order]
            kept = np.cumsum(drop)[:-1] == 0
            runs = pa.StructArray.from_arrays([pa.array(start - starts[doc]), pa.array(length), pa.array(period)],
                                              ["start", "length", "period"])
            left = offsets_of(kept)[starts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": np.diff(starts),
                "runs": pa.ListArray.from_arrays(pa.array(offsets_of(np.bincount(doc, minlength=batch.num_rows)), pa.int32()), runs),
                "collapsed": pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, n_words long, runs array<struct<start long, length long, period long>>, collapsed string")
