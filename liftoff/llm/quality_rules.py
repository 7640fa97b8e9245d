"""Quality rules whose limits follow the corpus: what is odd for a text depends on its language and source.

Each text gets a few figures. Their distribution is kept for every language and
source as a sketch: counts of logarithmic bins, which merge by addition, in any
order and with the same result. The limits of a group are read off its sketch,
or off that of its whole language where the group is small. A text that lies far
outside of what is usual in its group is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftoff.llm.common import cut, small_side, text_blocks
from liftoff.llm.shingles import _SPACE, _text_bytes

#: Words of a window that counts as repeated when it occurs again in the text.
WINDOW_WORDS = 8
#: Fewest words of an acceptable text, and largest percentage of its words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30
SYMBOLS = "#*$%&|<>"
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_ASCII_SPACE = " \t\n\v\f\r"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echo_words")

#: Figures with adaptive limits, and how far beyond the quartiles a limit lies at least.
FIGURES: dict[str, tuple[str, float]] = {
    "word_length": ("word_chars / n_words", 2.0),
    "symbol_share": ("n_symbols / n_words", 0.1),
    "repeated_line_share": ("n_dup_lines / n_lines", 0.5),
    "echo_share": ("n_echo_words / n_words", 0.2),
}
#: Quantiles come out with this relative error at most.
RELATIVE_ERROR = 0.01
#: A group with fewer texts takes the limits of its language.
LEAST_GROUP = 200
#: How many interquartile ranges beyond the quartiles a figure may lie.
REACH = 4.0


def _totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between every two offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def _repeated_words(words: np.ndarray, at: np.ndarray, width: int = WINDOW_WORDS) -> np.ndarray:
    """For each text, how many words lie in windows that occur twice or more in it.

    ``words`` numbers the words of all texts, which begin at ``at``. Windows get
    exact numbers by joining the numbers of their halves.
    """
    n = len(words)
    if n < width:
        return np.zeros(len(at) - 1, dtype=np.int64)
    joined, size = words, 1
    while size < width:
        joined = joined[:-size] * np.int64(n + 1) + joined[size:]
        joined, size = np.unique(joined, return_inverse=True)[1], size * 2
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    begins = np.flatnonzero(owner[: n - width + 1] == owner[width - 1 :])
    _, which, counts = np.unique(owner[begins] * np.int64(n + 1) + joined[begins], return_inverse=True, return_counts=True)
    begins = begins[counts[which] > 1]
    inside = np.zeros(n + 1, dtype=np.int64)
    inside[begins] += 1
    inside[begins + width] -= 1
    return _totals(np.cumsum(inside[:-1]) > 0, at)


def _measured(texts: pa.Array) -> list[np.ndarray]:
    """The columns ``_COUNTS`` for texts of which none is NULL."""
    numbers: dict[bytes, int] = {}
    words, at, lines = [], [0], []
    for text in texts.to_pylist():
        words += [numbers.setdefault(w, len(numbers)) for w in text.encode().split()]
        at.append(len(words))
        filled = [line for line in text.split("\n") if line.strip(_ASCII_SPACE)]
        lines.append((len(filled), len(filled) - len(set(filled))))
    data, offsets = _text_bytes(texts)
    words, at, (n_lines, repeated) = np.array(words, dtype=np.int64), np.array(at), np.array(lines, dtype=np.int64).reshape(-1, 2).T
    characters = _totals(~_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    echo = np.append(False, words[1:] == words[:-1])[: len(words)]
    echo[at[:-1][np.diff(at) > 0]] = False
    return [np.diff(at), characters, _totals(_SYMBOL[data], offsets), n_lines, repeated, _repeated_words(words, at), _totals(echo, at)]


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """(doc_id, *groups, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_echo_words) for every row of ``docs``.

    Words are runs of anything but ASCII white space, in whole texts; an echo
    word equals the word before it. A NULL text has none of anything. Repeated
    rows are measured each.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *[F.col(g).cast("string") for g in groups])
    kept = [f for f in docs.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            columns = [c for i, c in enumerate(batch.columns) if i != 1] + [pa.array(c, pa.int64()) for c in _measured(batch.column(1))]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + [*_COUNTS])

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in kept] + [f"{c} long" for c in _COUNTS])
    return docs.mapInArrow(run, schema)


def sketch_figures(measured: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """(*groups, figure, bin, texts): how many texts of a group have a figure in each bin.

    Bins grow by a constant factor, so that a quantile read off them has a
    bounded relative error; NULL is the bin of zero. Sketches of several groups
    or runs merge by adding ``texts``. Texts without words take no part.
    """
    figures = [F.struct(F.lit(name).alias("figure"), F.expr(ratio).alias("value")) for name, (ratio, _) in FIGURES.items()]
    values = measured.filter("n_words > 0").select(*groups, F.inline(F.array(*figures)))
    bins = F.when(F.col("value") > 0, F.ceil(F.log("value") / F.log(F.lit(_growth()))).cast("int"))
    return values.groupBy(*groups, "figure", bins.alias("bin")).agg(F.count(F.lit(1)).alias("texts"))


def _growth() -> float:
    return (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def adaptive_limits(sketch: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """(*groups, group_texts, limits) from the merged sketches of each group; ``limits`` maps a figure to its (low, high)."""
    merged = sketch.groupBy(*groups, "figure", "bin").agg(F.sum("texts").alias("texts"))
    figure = Window.partitionBy(*groups, "figure")
    below = F.sum("texts").over(figure.orderBy(F.asc_nulls_first("bin")))
    value = F.coalesce(F.pow(F.lit(_growth()), "bin") * (1 - RELATIVE_ERROR), F.lit(0.0))
    placed = merged.select(*groups, "figure", value.alias("value"), below.alias("below"), F.sum("texts").over(figure).alias("all"))
    first, third = (F.min(F.when(F.col("below") >= share * F.col("all"), F.col("value"))) for share in (0.25, 0.75))
    quartiles = placed.groupBy(*groups, "figure").agg(first.alias("q1"), third.alias("q3"), F.max("all").alias("group_texts"))
    least = F.create_map(*[F.lit(x) for name, (_, reach) in FIGURES.items() for x in (name, reach)])
    reach = F.greatest(REACH * (F.col("q3") - F.col("q1")), least[F.col("figure")])
    limit = F.struct("figure", F.struct((F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high")))
    return quartiles.groupBy(*groups).agg(F.max("group_texts").alias("group_texts"), F.map_from_entries(F.collect_list(limit)).alias("limits"))


def judge_texts(measured: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``measured`` with ``base_failed``, ``odd_figures`` and ``kept``.

    A text fails the base rules with fewer than ``LEAST_WORDS`` words or too
    many in repeated windows; those texts have no odd figures listed. Others are
    kept unless a figure lies outside of the limits of their group. A group of
    fewer than ``LEAST_GROUP`` texts goes by the next larger one: its language,
    then all texts. NULL is a language and a source like any other.
    """
    sketch = cut(sketch_figures(measured, groups))
    found, limits = measured, F.lit(None)
    for depth in range(len(groups) + 1):
        names = groups[:depth]
        level = small_side(cut(adaptive_limits(sketch, names))).select(*[F.col(g).alias(f"_{g}") for g in names], F.col("group_texts"), F.col("limits").alias(f"_limits{depth}"))
        if depth:
            level = level.filter(F.col("group_texts") >= LEAST_GROUP)
        same = F.lit(True)
        for g in names:
            same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
        found = found.join(level.drop("group_texts"), same, "left").drop(*[f"_{g}" for g in names])
        limits = F.col(f"_limits{depth}") if depth == 0 else F.coalesce(f"_limits{depth}", limits)
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    odd = [F.when(~F.expr(ratio).between(limits[name]["low"], limits[name]["high"]), F.lit(name)) for name, (ratio, _) in FIGURES.items()]
    odd_figures = F.when(base_failed, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*odd)))
    judged = found.select(*measured.columns, base_failed.alias("base_failed"), odd_figures.alias("odd_figures"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("odd_figures") == 0))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measures and judges every row of ``docs`` (doc_id, text, lang, source); see ``measure_texts`` and ``judge_texts``."""
    return judge_texts(cut(measure_texts(docs)))
