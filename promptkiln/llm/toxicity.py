"""Score texts for toxicity by their nearest labelled examples.

A text is the TF-IDF vector of its telling *stems*: the first four, five and six
letters of its words, as far as labelled examples show a firm link with the label
(chi-squared test).  All words together are one more, light term, so that the
cosine sees how dense the telling stems stand.  The score is a vote of the nearest examples by exact cosine,
weighted by closeness.  Examples stand in an inverted index cut into blocks; the
greatest weight of each stem in a block bounds every cosine there, so most blocks
are never opened.

A text without telling stems is compared by all its words with the toxic examples
that hold none either, so that copies and near copies of those are found too.

The examples, and with them the index that every executor gets, are a bounded
sample.  Document frequencies are counted over all texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptkiln.llm.storage import corpus_table
from promptkiln.llm.words import encode_words, offsets_of, split_words, take_runs, text_slices

STEM_LETTERS = (4, 5, 6)
#: Chi-squared value of one degree of freedom that pure chance reaches about once in twenty million stems.
FIRM_LINK = 30.0
#: A stem is dense in a text if it starts one word in so many, and a telling stem outweighs as many other words.
DENSE = 100
BLOCK = 256
#: Cosine by all words from which a text counts as a near copy, and the votes that an exact copy has.
CLOSE = 0.8
COPY_VOTES = 10


def word_stems(words: pa.Array) -> list[pa.Array]:
    """For each stem length, the lower-case stem of every word; null if the word is shorter.

    Signs and digits around a word don't count.  Words below the least length are their own stems.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"^\PL+|\PL+$", "")
    length = pc.utf8_length(letters)
    return [pc.if_else(pc.greater_equal(length, 1 if n == STEM_LETTERS[0] else n),
                       pc.utf8_slice_codeunits(letters, 0, n), pa.scalar(None, pa.string())) for n in STEM_LETTERS]


def text_stems(texts: pa.Array, known: pa.Array | None = None):
    """Text, stem and count of every stem of every text, in the order of texts; and each text's number of words.

    Stems are places in ``known``; without it, all stems count and are returned too.
    """
    words, starts = split_words(texts)
    codes, distinct = encode_words(words)
    stems = word_stems(distinct)
    every = known is None
    if every:
        known = pc.unique(pa.concat_arrays(stems)).drop_null()
    of_word = [pc.fill_null(pc.index_in(s, value_set=known), -1).to_numpy(zero_copy_only=False) for s in stems]
    telling = np.flatnonzero((np.max(of_word, axis=0) >= 0)[codes]) if len(distinct) else np.zeros(0, np.int64)
    text = np.searchsorted(starts, telling, side="right") - 1
    stem = np.concatenate([s[codes[telling]] for s in of_word]).astype(np.int64)
    pair = (np.tile(text, len(of_word)) * max(len(known), 1) + stem)[stem >= 0]
    pair, count = np.unique(pair, return_counts=True)
    found = pair // max(len(known), 1), pair % max(len(known), 1), count, np.diff(starts)
    return (*found, known) if every else found


def text_words(texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word and count of every lower-case word of every text, in the order of texts.

    Words are places in ``known``; all others of a text are ``len(known)`` and more.
    """
    words, starts = split_words(texts)
    codes, distinct = encode_words(pc.utf8_lower(words))
    place = pc.index_in(distinct, value_set=known).to_numpy(zero_copy_only=False)
    place = np.where(np.isnan(place), len(known) + np.arange(len(place)), place).astype(np.int64)
    most = len(known) + len(place) + 1
    pair, count = np.unique(np.repeat(np.arange(len(texts)), np.diff(starts)) * most + place[codes], return_counts=True)
    return pair // most, pair % most, count


def stem_links(examples: DataFrame, most_stems: int) -> list[str]:
    """Stems whose presence or density is firmly linked with ``toxic`` in ``examples``, the firmest first."""
    def count(batches):
        for batch in text_slices(batches, "text"):
            text, stem, times, words, stems = text_stems(batch.column("text"))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[text]
            dense = times * DENSE >= words[text]
            of_stem = lambda weights: np.bincount(stem, weights=weights, minlength=len(stems)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "stem": stems, "docs": of_stem(None), "toxic": of_stem(toxic),
                "dense_docs": of_stem(dense), "dense_toxic": of_stem(dense * toxic)})

    n, p = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()

    def link(docs: str, toxic: str) -> Column:
        docs, toxic = F.sum(docs).cast("double"), F.sum(toxic).cast("double")
        gap = toxic * n - docs * p
        return F.lit(float(n)) * gap * gap / F.greatest(docs * (n - docs) * F.lit(float(p) * (n - p)), F.lit(1.0))

    counted = examples.select("text", "toxic").mapInArrow(
        count, "stem string, docs long, toxic long, dense_docs long, dense_toxic long")
    return [r["stem"] for r in counted.groupBy("stem")
            .agg(F.greatest(link("docs", "toxic"), link("dense_docs", "dense_toxic")).alias("link"))
            .where(F.col("link") >= FIRM_LINK).orderBy(F.desc("link"), "stem").limit(most_stems).collect()]


class ExampleIndex:
    """Labelled example vectors in blocks, with each stem's greatest weight per block."""

    def __init__(self, vectors: dict[tuple, list], weights: np.ndarray, prior: float, nearest: int):
        """``vectors``: stems and counts, as tuples, to [examples, toxic ones, an example's id]."""
        self.weights, self.prior, self.nearest = weights, prior, nearest
        rows = sorted(vectors.items())  # vectors with the same leading stems share a block
        self.votes = np.array([[n, t] for _, (n, t, _) in rows], dtype=float).reshape(-1, 2)
        self.ids = [i for _, (_, _, i) in rows]
        blocks = -(-len(rows) // BLOCK)
        self.most = np.zeros((len(weights), blocks))
        postings: dict[tuple[int, int], tuple[list, list]] = {}
        for row, ((stems, counts), _) in enumerate(rows):
            for stem, weight in zip(stems, self.unit(np.array(stems), np.array(counts))):
                at, weighs = postings.setdefault((row // BLOCK, stem), ([], []))
                at.append(row % BLOCK)
                weighs.append(weight)
                self.most[stem, row // BLOCK] = max(self.most[stem, row // BLOCK], weight)
        self.postings = {key: (np.array(at), np.array(weighs)) for key, (at, weighs) in postings.items()}
        self.seen: dict[tuple, tuple[float, int | None]] = {}

    def unit(self, stems: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weight = counts * self.weights[stems]
        return weight / max(np.linalg.norm(weight), 1e-12)

    def search(self, stems: np.ndarray, counts: np.ndarray) -> list[tuple[float, int]]:
        """Cosine and row of the nearest example vectors, exactly; of equal ones the first rows."""
        query = self.unit(stems, counts)
        bounds = query @ self.most[stems]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == self.nearest and bounds[block] < best[-1][0] - 1e-9:
                break
            cosine = np.zeros(BLOCK)
            for stem, weight in zip(stems.tolist(), query):
                if found := self.postings.get((int(block), stem)):
                    cosine[found[0]] += weight * found[1]
            cosine = cosine.round(9)
            first = np.argsort(-cosine, kind="stable")[:self.nearest]
            best += [(float(cosine[i]), int(block) * BLOCK + int(i)) for i in first if cosine[i] > 0]
            best = sorted(best, key=lambda b: (-b[0], b[1]))[:self.nearest]
        return best

    def score(self, stems: np.ndarray, counts: np.ndarray) -> tuple[float, int | None]:
        """Share of toxic examples among the nearest, and the id of the nearest one.

        Votes weigh by the fourth power of the cosine.  The prior, the share among
        examples without any telling stem, counts as half a vote.
        """
        key = (stems.tobytes(), counts.tobytes())
        if key not in self.seen:
            if len(self.seen) > 20_000:
                self.seen.clear()
            near = self.search(stems, counts)
            votes = np.array([c ** 4 for c, _ in near]) @ self.votes[[r for _, r in near]] if near else np.zeros(2)
            self.seen[key] = (float((votes[1] + 0.5 * self.prior) / (votes[0] + 0.5)), self.ids[near[0][1]] if near else None)
        return self.seen[key]


class CopyIndex:
    """Examples by all their words, to find those with a cosine of ``CLOSE`` or more to a text.

    Words are numbered from the rarest on.  Two texts that are so close share a
    word before the point where what follows is too light to bring them together,
    so only the rare words in front of that point are looked up.
    """

    def __init__(self, row: np.ndarray, word: np.ndarray, count: np.ndarray, weights: np.ndarray, rows: int):
        """``weights`` has one entry per known word and a last one for all others."""
        self.weights, self.rows = weights, rows
        self.starts = np.searchsorted(row, np.arange(rows + 1))
        self.word, self.weight = word, self.unit(self.starts, word, count)
        front = self.front(self.starts, self.weight)
        order = np.argsort(word[front], kind="stable")
        self.found = row[front][order]
        self.found_starts = np.searchsorted(word[front][order], np.arange(len(weights)))

    def unit(self, starts: np.ndarray, word: np.ndarray, count: np.ndarray) -> np.ndarray:
        weight = count * self.weights[np.minimum(word, len(self.weights) - 1)]
        total = offsets_of_squares(weight)
        return weight / np.repeat(np.sqrt(total[starts[1:]] - total[starts[:-1]]), np.diff(starts))

    def front(self, starts: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Places of the words from which on a text still weighs ``CLOSE`` or more."""
        total = offsets_of_squares(weight)
        return np.flatnonzero(np.repeat(total[starts[1:]], np.diff(starts)) - total[:-1] >= CLOSE ** 2 - 1e-6)

    def search(self, text: np.ndarray, word: np.ndarray, count: np.ndarray, texts: int):
        """Text, example and cosine of all close pairs."""
        starts = np.searchsorted(text, np.arange(texts + 1))
        weight = self.unit(starts, word, count)
        # Words that no example has come last here, but they can't bring texts together.
        known = np.flatnonzero(word < len(self.weights) - 1)
        text, word, weight = text[known], word[known], weight[known]
        starts = np.searchsorted(text, np.arange(texts + 1))
        front = self.front(starts, weight)
        rows, ends = take_runs(self.found, self.found_starts, word[front])
        pairs = np.unique(np.repeat(text[front], np.diff(ends)) * self.rows + rows)
        near, dense = [], np.zeros(len(self.weights))
        for t, rows in zip(*group_runs(pairs // max(self.rows, 1), pairs % max(self.rows, 1))):
            own = slice(starts[t], starts[t + 1])
            dense[word[own]] = weight[own]
            places, ends = take_runs(np.arange(len(self.word)), self.starts, rows)
            cosine = np.add.reduceat(dense[self.word[places]] * self.weight[places], ends[:-1])
            dense[word[own]] = 0
            near += [(t, r, min(c, 1.0)) for r, c in zip(rows.tolist(), cosine.tolist()) if c >= CLOSE]
        return near


def offsets_of_squares(weight: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], np.cumsum(weight * weight)])


def group_runs(keys: np.ndarray, values: np.ndarray) -> tuple[list, list]:
    """Distinct ``keys``, which are sorted, and the values of each."""
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first].tolist(), np.split(values, first[1:]) if len(first) else []


def closeness(cosine: float) -> float:
    """Weight of a near copy's vote: 1 for a copy, 0 at the least cosine."""
    return ((cosine - CLOSE) / (1 - CLOSE)) ** 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000, most_stems: int = 4_000,
                 nearest: int = 15):
    """Learn from labelled documents; returns a function of an Arrow array of texts to scores and nearest examples.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with null in either are
    ignored, and of several labels the highest holds).  At most ``most_examples`` of
    them are used, drawn by a hash of ``doc_id``.  Equal texts count as one example.
    """
    spark = docs.sparkSession
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id") \
        .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
    # The sample has a fixed size, so every executor can get it.
    examples = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id") \
        .groupBy("text").agg(F.max("toxic").alias("toxic"), F.avg("toxic").alias("share"), F.min("doc_id").alias("doc_id")) \
        .checkpoint()
    stems = pa.array(stem_links(examples, most_stems), pa.string())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def with_length(texts):
        """Vectors of the texts that hold telling stems, each closed by its number of words."""
        text, stem, times, words = text_stems(texts, stems)
        last = np.flatnonzero(np.diff(text, append=-1)) + 1
        return (np.insert(text, last, text[last - 1]), np.insert(stem, last, len(stems)),
                np.insert(times, last, words[text[last - 1]]), words)

    def vectors(batches):
        for batch in text_slices(batches, "text"):
            text, stem, times, _ = with_length(batch.column("text"))
            cuts = np.searchsorted(text, np.arange(1, batch.num_rows))
            plain = np.bincount(text, minlength=batch.num_rows) == 0
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) > 0
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"),
                "stems": pa.array([s.tolist() for s in np.split(stem, cuts)], pa.list_(pa.int64())),
                "times": pa.array([t.tolist() for t in np.split(times, cuts)], pa.list_(pa.int64())),
                "plain_text": batch.column("text").take(pa.array(np.arange(batch.num_rows), mask=~(plain & toxic)))})

    grouped: dict[tuple, list] = {}
    plain_ids, plain_texts = [], []
    for r in examples.select("doc_id", "toxic", "text").mapInArrow(
            vectors, f"doc_id {id_type}, toxic int, stems array<long>, times array<long>, plain_text string") \
            .orderBy("doc_id").toLocalIterator():  # no more rows than examples
        vote = grouped.setdefault((tuple(r["stems"]), tuple(r["times"])), [0, 0, r["doc_id"]])
        vote[0] += 1
        vote[1] += r["toxic"]
        if (r["plain_text"] or "").strip(" \t\n\v\f\r"):
            plain_ids.append(r["doc_id"])
            plain_texts.append(r["plain_text"])
    plain = grouped.pop(((), ()), [0, 0, None])
    prior = (plain[1] + 0.1) / (plain[0] + 1)
    plain_texts = pa.array(plain_texts, pa.string())
    vocabulary = pc.unique(pc.utf8_lower(split_words(plain_texts)[0]))

    def count(batches):
        """Texts with each telling stem, then with each word of the plain toxic examples, then all texts."""
        found = np.zeros(len(stems) + len(vocabulary) + 1, np.int64)
        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            found[:len(stems)] += np.bincount(text_stems(texts, stems)[1], minlength=len(stems))
            if len(vocabulary):
                word = text_words(texts, vocabulary)[1]
                found[len(stems):-1] += np.bincount(word[word < len(vocabulary)], minlength=len(vocabulary))
            found[-1] += batch.num_rows
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": at.astype(np.int32), "docs": found[at]})

    counted = docs.select("text").mapInArrow(count, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")) \
        .toArrow()  # one row per known stem or word
    frequency = np.zeros(len(stems) + len(vocabulary) + 1)
    frequency[counted["term"].to_numpy()] = counted["docs"].to_numpy()
    idf = 1 + np.log((1 + frequency[-1]) / (1 + frequency[:-1]))
    weights = idf[:len(stems)]
    weights = np.append(weights, weights.mean() / DENSE if len(stems) else 1.0)  # the last term is any word
    rarest_first = np.argsort(-idf[len(stems):], kind="stable")
    vocabulary = vocabulary.take(pa.array(rarest_first))
    word_weights = np.append(idf[len(stems):][rarest_first], 1 + np.log((1 + frequency[-1]) / 2))
    copies = CopyIndex(*text_words(plain_texts, vocabulary), word_weights, len(plain_texts))

    def neighbours(batches):
        """Labels of the plain examples around each plain toxic one."""
        for batch in text_slices(batches, "text"):
            batch = batch.filter(pa.array(np.bincount(text_stems(batch.column("text"), stems)[0], minlength=batch.num_rows) == 0))
            near = copies.search(*text_words(batch.column("text"), vocabulary), batch.num_rows)
            share = batch.column("share").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({
                "example": pa.array([r for _, r, _ in near], pa.int32()),
                "votes": pa.array([closeness(c) for _, _, c in near], pa.float64()),
                "toxic": pa.array([closeness(c) * share[t] for t, _, c in near], pa.float64())})

    shares = np.zeros(len(plain_texts))
    if len(plain_texts):
        for r in examples.select("text", "share").mapInArrow(neighbours, "example int, votes double, toxic double") \
                .groupBy("example").agg(F.sum("toxic") / F.sum("votes")).collect():  # one row per plain toxic example
            shares[r[0]] = r[1]
    sent = spark.sparkContext.broadcast({"settings": (grouped, weights, prior, nearest), "copies": copies,
                                         "vocabulary": vocabulary, "shares": shares, "ids": plain_ids})

    def score(texts: pa.Array) -> tuple[np.ndarray, list]:
        kept = sent.value  # stays in its Python worker, with the index built from it
        if "index" not in kept:
            kept["index"] = ExampleIndex(*kept["settings"])
        text, stem, times, _ = with_length(texts)
        scores, near = np.full(len(texts), prior), [None] * len(texts)
        cuts = np.flatnonzero(np.diff(text, prepend=-1))
        for begin, end in zip(cuts, np.append(cuts[1:], len(text))):
            scores[text[begin]], near[text[begin]] = kept["index"].score(stem[begin:end], times[begin:end])
        rest = np.setdiff1d(np.arange(len(texts)), text)
        if len(rest) and kept["ids"]:
            found = kept["copies"].search(*text_words(texts.take(pa.array(rest)), kept["vocabulary"]), len(rest))
            votes: dict[int, list] = {}
            for t, example, cosine in found:
                votes.setdefault(int(rest[t]), []).append((closeness(cosine), -example))
            for t, close in votes.items():
                most, first = max(close)
                toxic = sum(c * kept["shares"][-e] for c, e in close) / max(sum(c for c, _ in close), 1e-12)
                scores[t] = (COPY_VOTES * most * toxic + 0.5 * prior) / (COPY_VOTES * most + 0.5)
                near[t] = kept["ids"][-first]
        return scores, near

    return score


def in_training(doc_id: Column) -> Column:
    """Whether a document's label may be learnt; the rest, a third, is held out to measure the scores."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 != 1, F.lit(True))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, **settings) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; columns as given.

    Null and empty texts hold nothing telling and stay.
    """
    score = fit_toxicity(docs, labels, **settings)

    def keep(batches):
        for batch in text_slices(batches, "text"):
            yield batch.filter(pa.array(score(batch.column("text"))[0] < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark, sf_dir: str) -> DataFrame:
    """Toxicity score, decision at 0.7 and nearest labelled example of every document."""
    docs = corpus_table(spark, sf_dir, "documents")
    labels = corpus_table(spark, sf_dir, "labels").where(in_training(F.col("doc_id")))
    score = fit_toxicity(docs, labels)

    def run(batches):
        for batch in text_slices(batches, "text"):
            scores, near = score(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": scores,
                                              "nearest_example": pa.array(near, pa.int64())})

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, nearest_example long")
    return scored.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "nearest_example")
