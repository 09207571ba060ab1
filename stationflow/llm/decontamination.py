"""Passages of test sets in training texts.

Every run of ten consecutive words of a test item is a window. All windows form a
hash set; each run of ten words of a text is looked up in it, and what a sketch of
the set lets through is compared with the windows word by word. Texts that hold
test passages can be dropped, or the passages cut out of them.

Words are runs of ASCII letters and digits and all other characters from U+0080
on, with A-Z lower-cased, so neither case nor punctuation hides a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import materialize
from stationflow.llm.text import ascii_lower, whole_text

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same on texts whose capitals are kept.
CASED_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WIDTH = 10
#: Bits of the sketch as a power of two. It never grows; a larger test set only lets more runs of words through.
SKETCH_BITS = 20
RUN = "array<struct<start:int,end:int>>"


def plain_words(text: Column) -> Column:
    """All words of a non-null text; an empty array when it has none."""
    return F.filter(F.split(ascii_lower(text), GAP), lambda w: w != "")


def _run(words: str, at: Column, length: int) -> list[Column]:
    """So many words from a place on; nulls past the end, which hashes and joined texts leave out."""
    return [F.get(words, at + k) for k in range(length)]


def test_windows(items: DataFrame, item: str = "item_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """One row (window, length, slot, items) per distinct window: its words and the ids of the items that hold it.

    An item of fewer words is one window; one without words, or without an id, has none.
    """
    last = F.greatest(F.size("words") - width, F.lit(0))
    windows = F.transform(F.sequence(F.lit(0), last), lambda at: F.struct(
        F.concat_ws(" ", *_run("words", at, width)).alias("window"), F.least(F.size("words"), F.lit(width)).alias("length"),
        _slot(_run("words", at, width)).alias("slot")))
    return (items.select(F.col(item).cast("string").alias("item"), plain_words(whole_text(text)).alias("words"))
            .where("item is not null and size(words) > 0").select("item", F.explode(windows).alias("w"))
            .groupBy("w.window", "w.length", "w.slot").agg(F.collect_set("item").alias("items")))


def _slot(words: list[Column]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*words), 64 - SKETCH_BITS).cast("int")


def sketch(windows: DataFrame) -> Column:
    """A constant of 2^20 bits in 64-bit cells, set at the slot of each window."""
    cells = dict(windows.groupBy(F.shiftright("slot", 6)).agg(F.expr("bit_or(shiftleft(1L, slot & 63))")).collect())
    bits = (str(cells.get(i, 0)) for i in range(1 << (SKETCH_BITS - 6)))
    return F.split(F.lit(",".join(bits)), ",").cast("array<long>")


def merged(runs: Column | str) -> Column:
    """Sorted runs with those that touch or overlap made one."""
    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end")))
        return F.when((F.size(done) > 0) & (run["start"] <= F.get(done, F.size(done) - 1)["end"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), joined)).otherwise(F.array_append(done, run))

    return F.aggregate(runs, F.array().cast(RUN), add)


def find_passages(df: DataFrame, items: DataFrame, keep: list[str] | None = None, text: str = "text",
                  item: str = "item_id", width: int = WIDTH) -> DataFrame:
    """Add ``n_words``, ``passages`` and ``items`` to the columns ``keep`` (all by default) of each row.

    Passages are arrays of (start, end): the words, counted from 0 and ``end``
    exclusive, that lie in some window of a test item. ``items`` are the ids, as
    strings, of the items whose windows occur. Columns of these three names are
    replaced. A null text has no words; repeated rows give repeated results;
    without test items nothing is found.
    """
    kept = [c for c in (keep or df.columns) if c not in ("n_words", "passages", "items")]
    windows = materialize(test_windows(items, item, text, width), "test-windows")
    bits = sketch(windows)
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most `width` of them

    def candidates(length: int) -> Column:
        def listed(at: Column) -> Column:
            slot = _slot(_run("words", at, length))
            return F.getbit(F.get(bits, F.shiftright(slot, 6)), slot.bitwiseAND(F.lit(63))) == 1

        return F.transform(F.filter(F.sequence(F.lit(0), F.size("words") - 1), listed), lambda at: F.struct(
            at.alias("start"), F.concat_ws(" ", *_run("words", at, length)).alias("window")))

    split = df.select(F.struct(*kept).alias("row"), plain_words(whole_text(text)).alias("words"))
    runs = F.when(F.size("words") > 0, F.concat(*map(candidates, lengths))) if lengths else F.lit(None)
    # The stored rows keep their numbers, so what is found for a row can be joined to it, whatever its id.
    scanned = materialize(split.select("row", F.size("words").cast("long").alias("n_words"), runs.cast("array<struct<start:int,window:string>>").alias("runs"),
                                       F.monotonically_increasing_id().alias("number")), "scanned-texts")
    hits = scanned.where("size(runs) > 0").select("number", F.explode("runs").alias("r")).select("number", "r.*").join(
        windows, "window")
    found = hits.groupBy("number").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return scanned.select("number", "row", "n_words").join(found, "number", "left").select(
        "row.*", "n_words", merged(F.coalesce("hit", F.array().cast(RUN))).alias("passages"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(found: DataFrame) -> DataFrame:
    """Only the rows in which :func:`find_passages` found nothing."""
    return found.where(F.size("passages") == 0).drop("n_words", "passages", "items")


def without_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """All rows, with the words of test passages and what follows each of them cut out of the texts."""
    words = F.filter(F.split(F.col(text), CASED_GAP), lambda w: w != "")
    gaps = F.split(F.col(text), CASED_WORD, -1)
    rest = F.filter(F.transform(words, lambda w, i: F.when(~F.exists(
        "passages", lambda p: (p["start"] <= i) & (i < p["end"])), F.concat(w, F.get(gaps, i + 1)))), lambda w: w.isNotNull())
    cut = F.when(F.size("passages") > 0, F.concat(F.get(gaps, F.lit(0)), F.array_join(rest, ""))).otherwise(F.col(text))
    return found.withColumn(text, cut).drop("n_words", "passages", "items")
