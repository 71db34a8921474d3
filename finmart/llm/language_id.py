"""The language of every text, found word by word, so that texts in several languages are told apart.

Each letter belongs to a script, and a script is written by few languages: those are the candidates
for a word. Each word gets a score per candidate from how often its runs of three and four letters
occur in the languages' own texts. The Viterbi path through a text's words, where a change of language
costs a penalty, labels spans; the language with the most letters is the text's.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.words import SLICE_BYTES, mix, slices, text_buffer

TRAINING_DOCUMENTS = 3_000
"""About as many documents of each language are learned from, chosen by a hash of their id."""
BUCKETS = 1 << 17
"""Hash buckets of letter runs in a language's table (half a MB)."""
SWITCH = 12.0
"""Cost of changing the language between two words, in the unit of word scores."""
SCRIPT_SHARE = 0.02
"""A language is a candidate for a script that at least this share of its words is written in."""
UNKNOWN = "und"
BLOCK = 64

# First code points of the scripts' blocks, in order; a block ends where the next one begins.
SCRIPT_BLOCKS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Odia"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"), (0x1780, "Khmer"),
    (0x1800, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x2C60, "Latin"),
    (0x2C80, "other"), (0x2E80, "Han"), (0x3040, "Kana"), (0x3100, "Han"), (0x3130, "Hangul"), (0x3190, "Han"),
    (0xA000, "other"), (0xA720, "Latin"), (0xA800, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"),
    (0xF900, "Han"), (0xFB00, "Latin"), (0xFB13, "Armenian"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"),
    (0xFE00, "other"), (0xFF21, "Latin"), (0xFF65, "Kana"), (0xFFA0, "Hangul"), (0x10000, "other"), (0x20000, "Han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_BLOCKS})


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point its lower-case letter, 0 where no word can go on, and its script."""
    letters = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        if unicodedata.category(chr(code))[0] in "LM":
            low = chr(code).lower()
            letters[code] = ord(low) if len(low) == 1 else code
    first, names = zip(*SCRIPT_BLOCKS, strict=True)
    blocks = np.array([SCRIPTS.index(n) for n in names], dtype=np.uint8)
    return letters, np.repeat(blocks, np.diff([*first, 0x110000]))


@dataclass
class LetterRuns:
    """The words of a slice of texts, as runs of letters."""

    counts: np.ndarray
    """Words in each text."""
    begin: np.ndarray
    """Position of each word's first character in its text."""
    length: np.ndarray
    """Letters of each word."""
    script: np.ndarray
    """Script of each word's first letter."""
    buckets: np.ndarray
    """Hash buckets of all runs of three and four letters, in word order."""
    sizes: np.ndarray
    """How many of them belong to each word."""


def letter_runs(texts: list[str | None]) -> LetterRuns:
    """Words are runs of letters and marks; the end of a word counts as a letter on both sides."""
    table, scripts = _characters()
    codes = np.frombuffer("\n".join(["", *(t or "" for t in texts), ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    lengths = np.fromiter((len(t or "") for t in texts), dtype=np.int64, count=len(texts))
    first = np.cumsum(np.concatenate([[1], lengths + 1]))
    letters = table[codes]
    inside = letters > 0
    begin = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    end = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    owner = np.searchsorted(first, begin, side="right") - 1
    # runs end at each letter and at the first character after the word
    at = np.flatnonzero(inside | np.concatenate([[False], inside[:-1]]))
    one, two = letters[at - 1].astype(np.uint64), letters[at - 2].astype(np.uint64)
    two[one == 0] = 0
    three = letters[np.maximum(at - 3, 0)].astype(np.uint64)
    three[two == 0] = 0
    short = letters[at].astype(np.uint64) | (one << np.uint64(21)) | (two << np.uint64(42))
    long = mix(short) + three
    both = np.empty(2 * len(at), dtype=np.int32)
    both[0::2], both[1::2] = mix(short + np.uint64(1)) % np.uint64(BUCKETS), mix(long) % np.uint64(BUCKETS)
    return LetterRuns(
        np.bincount(owner, minlength=len(texts)), begin - first[owner], end - begin, scripts[codes[begin]], both, 2 * (end - begin + 1)
    )


@dataclass
class LanguageModel:
    """What each language's words look like."""

    languages: list[str]
    weights: np.ndarray
    """Log share of each bucket among a language's letter runs, by bucket and language."""
    barred: np.ndarray
    """By script and language, the score of a language that is no candidate."""


def fit_languages(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Learn from the whole texts of about `limit` documents of each `lang`; None without any.

    Rows with a null lang or text are ignored. The model grows with the number of languages only.
    """
    known = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    known = known.where("lang IS NOT NULL AND text IS NOT NULL")
    share = {r.lang: limit / r["count"] for r in known.groupBy("lang").count().collect()}
    if not share:
        return None
    names = sorted(share)
    taken = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    sample = known.where(F.abs(F.xxhash64("doc_id") % 1_000_003) < taken * 1_000_003).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, np.ndarray] = {}
        for batch in batches:
            column, langs = batch.column(1), np.array(batch.column(0).to_pylist(), dtype=object)
            _, offsets = text_buffer(column)
            for low, high in slices(offsets) if len(column) else ():
                words = letter_runs(column.slice(low, high - low).to_pylist())
                own = np.repeat(np.arange(high - low), words.counts)
                for lang in set(langs[low:high]):
                    mine = (langs[low:high] == lang)[own]
                    total = runs.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), dtype=np.int64))
                    total[:BUCKETS] += np.bincount(words.buckets[np.repeat(mine, words.sizes)], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(words.script[mine], minlength=len(SCRIPTS))
        for lang, total in runs.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(found), pa.array(total[found])], ["lang", "place", "n"]
            )

    counted = sample.mapInArrow(count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(names)))
    column = np.searchsorted(names, np.array(rows["lang"].to_pylist(), dtype=str)) if len(rows) else []
    counts[rows["place"].to_numpy(), column] = rows["n"].to_numpy()
    runs, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    candidate = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    candidate |= ~candidate.any(axis=1, keepdims=True)  # nobody's script: every language may be meant
    weights = np.log(runs / runs.sum(axis=0)).astype(np.float32)
    return LanguageModel(names, weights, np.where(candidate, 0.0, -1e6).astype(np.float32))


def best_labels(scores: np.ndarray, starts: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The label of each word on the path with the greatest sum of scores less `switch` for each change.

    `scores` has a row per word and a column per label; text t has the words starts[t] to
    starts[t + 1]. Texts are cut into blocks of 64 words. All blocks advance together, once for every
    label that the word before a block may have; a pass over the blocks then picks those labels, and
    a last one over all blocks the words' own. Ties go to staying, then to the first label.
    """
    n, k = scores.shape
    if not n:
        return np.zeros(0, dtype=np.int64)
    sizes = np.diff(starts)
    per_text = -(-sizes // BLOCK)
    text = np.repeat(np.arange(len(sizes)), per_text)
    first_block = np.cumsum(per_text) - per_text
    number = np.arange(len(text)) - first_block[text]
    begin = starts[text] + number * BLOCK
    length = np.minimum(starts[text + 1] - begin, BLOCK)
    order = np.argsort(-length, kind="stable")  # long blocks first, so that those still running are a prefix
    begin, running = begin[order], np.searchsorted(-length[order], -np.arange(BLOCK), side="left")

    gain = np.full((len(text), k, k), -np.inf)
    gain[:, np.arange(k), np.arange(k)] = 0.0
    came = np.zeros((BLOCK, len(text), k, k), dtype=np.uint8 if k < 256 else np.int32)
    for step in range(BLOCK):
        m = running[step]
        if not m:
            break
        before = gain[:m]
        top = before.argmax(axis=2)
        change = np.take_along_axis(before, top[..., None], axis=2) - switch
        came[step, :m] = np.where(change > before, top[..., None], np.arange(k))
        gain[:m] = np.maximum(before, change) + scores[begin[:m] + step][:, None, :]

    place = np.empty(len(text), dtype=np.int64)
    place[order] = np.arange(len(text))
    total = np.zeros((len(sizes), k))
    entered = np.zeros((len(text), k), dtype=np.int64)
    for level in range(int(per_text.max())):
        alive = np.flatnonzero(per_text > level)
        paths = total[alive][:, :, None] + gain[place[first_block[alive] + level]]
        entered[first_block[alive] + level] = paths.argmax(axis=1)
        total[alive] = paths.max(axis=1)
    leaving = np.zeros(len(text), dtype=np.int64)
    label = total.argmax(axis=1)
    for level in range(int(per_text.max()) - 1, -1, -1):
        alive = np.flatnonzero(per_text > level)
        leaving[first_block[alive] + level] = label[alive]
        label[alive] = entered[first_block[alive] + level, label[alive]]

    labels = np.zeros(n, dtype=np.int64)
    now, enter = leaving[order], entered[np.arange(len(text)), leaving][order]
    for step in range(BLOCK - 1, -1, -1):
        at = np.arange(running[step])
        labels[begin[at] + step] = now[at]
        now[at] = came[step, at, enter[at], now[at]]
    return labels


def word_scores(words: LetterRuns, model: LanguageModel) -> np.ndarray:
    """A score for each word and language; runs of letters overlap, so a word's sum is scaled down."""
    if not len(words.sizes):
        return np.zeros((0, len(model.languages)))
    ends = np.cumsum(words.sizes)
    sums = np.add.reduceat(model.weights[words.buckets], ends - words.sizes, axis=0)
    return 0.25 * (sums - sums.max(axis=1, keepdims=True)) + model.barred[words.script]


def label_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds `language`, `language_score` and `language_spans` to every row; all other columns stay.

    A span is (begin, end, language): the code points from the first to after the last word of a
    stretch in one language. `language` is the one with the most letters, the first by name among
    equals; the score is its share of all letters. Null texts and texts without a letter are `und`
    with score 0 and no span, and so is every text without a model. Texts are read whole, and
    earlier columns of the three names are replaced.
    """
    kept = documents.drop("language", "language_score", "language_spans")
    span = "array<struct<begin: int, end: int, language: string>>"
    if model is None:
        return kept.selectExpr("*", f"'{UNKNOWN}' language", "0D language_score", f"CAST(array() AS {span}) language_spans")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    size = SLICE_BYTES * 64 // max(64, len(model.languages) ** 2)  # a word's paths grow with the square of the languages
    at = kept.columns.index("text")
    names = [*kept.columns, "language", "language_score", "language_spans"]
    span_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("language", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            column = batch.column(at)
            _, offsets = text_buffer(column)
            for low, high in slices(offsets, size) if len(column) else ():
                words = letter_runs(column.slice(low, high - low).to_pylist())
                starts = np.concatenate([[0], np.cumsum(words.counts)])
                labels = best_labels(word_scores(words, model), starts)
                row = np.repeat(np.arange(high - low), words.counts)
                letters = np.zeros((high - low, len(model.languages)))
                np.add.at(letters, (row, labels), words.length)
                total = letters.sum(axis=1)
                best = np.where(total > 0, letters.argmax(axis=1), len(model.languages))
                score = letters.max(axis=1) / np.maximum(total, 1)
                new = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(labels, prepend=-1))
                last = np.append(new[1:], len(row)) - 1 if len(new) else new
                spans = pa.StructArray.from_arrays(
                    [
                        pa.array(words.begin[new].astype(np.int32)),
                        pa.array((words.begin[last] + words.length[last]).astype(np.int32)),
                        pa.array(languages[labels[new]], pa.string()),
                    ],
                    fields=list(span_type.value_type),
                )
                ends = np.searchsorted(row[new], np.arange(high - low + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(ends), spans)
                columns = [c.slice(low, high - low) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(languages[best], pa.string()), pa.array(score), found], names)

    schema = kept.selectExpr("*", "'' language", "0D language_score", f"CAST(array() AS {span}) language_spans").schema
    for field in schema.fields[-3:]:
        field.nullable = True
    return kept.mapInArrow(label, schema)
