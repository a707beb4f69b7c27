"""Passages that repeat across documents, removed wherever an earlier document has them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelbeam.llm.suffixes import least_owners
from reelbeam.llm.wordhash import _BASE, _BYTE_VALUES, _INVERSE, _powers, mix, text_slices
from reelbeam.session import materialize

#: Strings of this many bytes count as repeated.
LENGTH = 50
#: Every such string is found by the least hash among the 24-byte strings in it.
SEED_BYTES = 24
#: Text behind one group of seeds, and passage text compared by one task.
TEXT_GROUP_BYTES, PASSAGE_GROUP_BYTES = 64 << 20, 3 << 20
#: A seed in more texts than this is common: strings around it are grouped by themselves.
COMMON_TEXTS = 10_000
NO_ID = (1 << 63) - 1


def seeds(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(text, start, count, lead, hash): runs of strings of ``length`` bytes that have one seed,
    which begins ``lead`` bytes after the first of them.

    A string's seed depends on the string alone, so equal strings have equal seeds wherever
    they stand. Each start in a text belongs to exactly one run.
    """
    n, width = len(data), length - SEED_BYTES + 1
    if n < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4)) + (np.zeros(0, dtype=np.uint64),)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, n), out=sums[1:])
    hashes = mix((sums[SEED_BYTES:] - sums[:-SEED_BYTES]) * _powers(_INVERSE, n - SEED_BYTES + 1))
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    have = 1
    while have < width:  # least of ever wider windows
        step = min(have, width - have)
        least = np.minimum(least[: len(least) - step], least[step:])
        have += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + length <= offsets[text + 1])
    seed, text = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64), text[start]
    head = np.flatnonzero(np.concatenate([[True], (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])])[: len(seed)])
    count = np.diff(np.append(head, len(seed)))
    return text[head], start[head] - offsets[text[head]], count, seed[head] - start[head], hashes[seed[head]]


def _grouped(group: np.ndarray, text: np.ndarray, per_text: dict[str, np.ndarray], columns: dict[str, np.ndarray]) -> Iterator[dict]:
    """One packed row per group: what its texts have, their numbers of entries and the entries."""
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        heads = np.flatnonzero(np.concatenate([[True], np.diff(text[rows]) != 0]))
        yield (
            {"group": int(group[rows[0]]), "entries": np.diff(np.append(heads, len(rows))).astype("<u4").tobytes()}
            | {name: values[text[rows[heads]]].tobytes() for name, values in per_text.items()}
            | {name: values[rows].tobytes() for name, values in columns.items()}
        )


def _steps(values: bytes) -> bytes:
    """32-bit values as differences with their bytes apart, which compresses well if they rise."""
    return np.diff(np.frombuffer(values, "<u4"), prepend=np.uint32(0)).view("u1").reshape(-1, 4).T.tobytes()


def _values(steps: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(steps, "u1").reshape(4, -1).T).view("<u4").ravel(), dtype=np.uint32)


def _digests(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype="S16") if len(column) else np.zeros(0, dtype="S16")


def _unpack(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _settled_groups(texts: np.ndarray, groups: int) -> np.ndarray:
    """Groups below -1, by text, for entries that need no comparison any more."""
    return -2 - (texts.view("u1").reshape(-1, 16)[:, :4].copy().view("<u4").ravel() % groups).astype(np.int64)


def _inner_entries(text: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of texts between the first and the last with the same seed; each seed's first entry and number of entries."""
    order = np.argsort(seed, kind="stable")
    sorted_seed, of_seed = seed[order], text[order]
    heads = np.flatnonzero(np.concatenate([[True], sorted_seed[1:] != sorted_seed[:-1]])[: len(order)])
    del sorted_seed
    sizes = np.diff(np.append(heads, len(order)))
    inner = of_seed > np.repeat(of_seed[heads], sizes)
    inner &= of_seed < np.repeat(of_seed[heads + sizes - 1], sizes)
    return order[inner], order[heads], sizes


_SEEDED = "group int, entries binary, texts binary, seed binary, run binary, weight binary"


def _seeder(groups: int):
    """Texts to their seeds, packed by group of seeds.

    Of the texts in a batch that have one seed, only the first and the last meet those of other
    batches: two are enough to show that it repeats. The others are settled here.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, once = np.unique(_digests(batch.column("_digest")), return_index=True)
            found = []
            if len(once) < len(batch):
                batch = batch.take(pa.array(np.sort(once)))
            for row, data, offsets in text_slices(batch.column("_text")):
                text, *_, seed = seeds(data, offsets)
                run_of_text = np.arange(len(text)) - np.searchsorted(text, text)
                found.append(((text + row).astype(np.int32), run_of_text.astype("<u4"), seed))
            text, run_of_text, seed = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3
            found.clear()
            seed, texts = seed.astype(np.uint64, copy=False), _digests(batch.column("_digest"))
            group, weight = (seed % np.uint64(groups)).astype(np.int32), np.zeros(len(seed), dtype="u1")
            inner, first, sizes = _inner_entries(text, seed)
            group[inner], weight[first] = _settled_groups(texts, groups)[text[inner]], np.ceil(np.log2(sizes))
            del inner, first, sizes
            columns = {"seed": (seed >> np.uint64(32)).astype("<u4"), "run": run_of_text.astype("<u4", copy=False), "weight": weight}
            packed = _grouped(group, text, {"texts": texts}, columns)
            rows = [row | {"run": _steps(row["run"])} for row in packed]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([(n, pa.int32() if n == "group" else pa.binary()) for n in rows[0]]))

    return run


_PACKED_RUNS = "group int, entries binary, texts binary, run binary"
_RUNS = "_digest binary, runs binary"


def _binary(names: Sequence[str]) -> pa.Schema:
    return pa.schema([(name, pa.int32() if name == "group" else pa.binary()) for name in names])


def _repeated_seeds(groups: int, common: int):
    """Finds the runs of one group whose seed occurs in different texts and packs them anew, by
    group of texts. Seeds that more than ``common`` runs have go to group -1."""

    def run_group(table: pa.Table) -> pa.Table:
        texts, run = _unpack(table["texts"], "S16"), np.concatenate([_values(x) for x in table["run"].to_pylist()])
        text, often = np.repeat(np.arange(len(texts)), _unpack(table["entries"], "<u4")), np.zeros(0, dtype="<u4")
        if table["group"][0].as_py() >= 0:
            seed, weight = _unpack(table["seed"], "<u4"), _unpack(table["weight"], "u1")
            _, same = np.unique(texts, return_inverse=True)  # copies of a text count as one
            order = np.argsort(seed, kind="stable")
            heads, of_seed = np.flatnonzero(np.concatenate([[True], np.diff(seed[order]) != 0])), same[text][order]
            repeated = np.minimum.reduceat(of_seed, heads) < np.maximum.reduceat(of_seed, heads)
            often = seed[order[heads]][repeated & (np.add.reduceat(2.0 ** weight[order], heads) > common)]
            kept = np.sort(order[np.repeat(repeated, np.diff(np.append(heads, len(order))))])
            text, run = text[kept], run[kept]
        packed = [row | {"run": _steps(row["run"])} for row in _grouped(_settled_groups(texts, groups)[text], text, {"texts": texts}, {"run": run})]
        if len(often):
            packed.append({"group": -1, "entries": b"", "texts": b"", "run": often.tobytes()})
        return pa.Table.from_pylist(packed, schema=_binary(["group", "entries", "texts", "run"]))

    return run_group


def _runs_by_text(table: pa.Table) -> pa.Table:
    """One row per text with all its runs; common seeds are a row without a text."""
    if table["group"][0].as_py() == -1:
        return pa.Table.from_pylist([{"_digest": b"", "runs": b"".join(table["run"].to_pylist())}], schema=_binary(["_digest", "runs"]))
    texts, text = np.unique(_unpack(table["texts"], "S16"), return_inverse=True)
    text = np.repeat(text, _unpack(table["entries"], "<u4"))
    run = np.concatenate([_values(x) for x in table["run"].to_pylist()])
    found = np.unique(text.astype(np.uint64) << np.uint64(32) | run)  # copies of a text may both return a run
    text, run = (found >> np.uint64(32)).astype(np.int64), found.astype("<u4")
    cuts = np.cumsum(np.bincount(text, minlength=len(texts)))[:-1]
    rows = [{"_digest": t.ljust(16, b"\0"), "runs": r.tobytes()} for t, r in zip(texts, np.split(run, cuts), strict=True)]
    return pa.Table.from_pylist(rows, schema=_binary(["_digest", "runs"]))


_PASSAGES = "group int, entries binary, texts binary, owner binary, start binary, count binary, lead binary, passage binary"


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all spans, one after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def _hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """A hash of each string of ``data``, the same wherever it stands."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return (sums[start + length] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start]


def _passage_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray, seed: np.ndarray) -> np.ndarray:
    return mix(_hashes(data, start, length) + mix(seed + length.astype(np.uint64)))


def _pairs_of_strings(start: np.ndarray, count: np.ndarray, lead: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings cut into runs of at most two: (run, start, count, lead, core).

    The 49 bytes from ``core`` are in both strings that a pair can have, so equal strings
    have equal cores, whether or not their neighbours are there.
    """
    pairs = lead // 2 - (lead - count + 1) // 2 + 1
    run = np.repeat(np.arange(len(count)), pairs)
    pair = lead[run] // 2 - (np.arange(len(run)) - np.repeat(np.cumsum(pairs) - pairs, pairs))
    high, low = np.minimum(lead[run], 2 * pair + 1), np.maximum((lead - count + 1)[run], 2 * pair)
    seed_at = (start + lead)[run]
    return run, seed_at - high, high - low + 1, high, seed_at - 2 * pair


def _passage_cutter(groups: int, common: np.ndarray):
    """Texts with their repeated seeds to the passages around those, packed by group of seeds.

    Passages around a common seed are cut into pairs of strings, grouped by what the two share.
    Of equal passages in a slice of texts, only that of the least owner meets those of other
    slices; the others are known to repeat an earlier document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digest, ids, rows = _digests(batch.column("_digest")), batch.column("_id").to_numpy(), []
            for row, data, offsets in text_slices(batch.column("_text")):
                text, start, count, lead, seed = seeds(data, offsets)
                runs = [np.frombuffer(own, "<u4") for own in batch.column("_runs").slice(row, len(offsets) - 1).to_pylist()]
                marked = np.concatenate([np.searchsorted(text, k) + own for k, own in enumerate(runs)]).astype(np.int64)
                text, start, count, lead, seed = (x[marked] for x in (text, start + offsets[text], count, lead, seed))
                key, often = seed, np.isin((seed >> np.uint64(32)).astype("<u4"), common)
                if often.any():
                    of, *pairs, core = _pairs_of_strings(start[often], count[often], lead[often])
                    start, count, lead = (np.concatenate([x[~often], own]) for x, own in zip((start, count, lead), pairs, strict=True))
                    text, seed = (np.concatenate([x[~often], x[often][of]]) for x in (text, seed))
                    key = np.concatenate([key[~often], _hashes(data, core, LENGTH - 1)])
                length, owner = count.astype(np.int64) + LENGTH - 1, ids[row:][text]
                _, same = np.unique(_passage_hashes(data, start, length, seed), return_inverse=True)
                least = np.full(len(same), NO_ID)
                np.minimum.at(least, same, owner)
                settled = owner > least[same]
                group = np.where(settled, _settled_groups(digest[row:], groups)[text], (mix(key) % np.uint64(groups)).astype(np.int64))
                order = np.lexsort((start, group))
                start, count, lead, text, group = (x[order] for x in (start, count, lead, text, group))
                length = np.where(group < 0, 0, length[order])
                cut = np.concatenate([[0], np.cumsum(length)])
                passages = data[_spans(start, length)].tobytes()
                bounds = np.append(np.flatnonzero(np.concatenate([[True], np.diff(group) != 0])), len(group)) if len(group) else [0]
                packed = _grouped(
                    group, text, {"texts": digest[row:], "owner": ids[row:]},
                    {"start": (start - offsets[text]).astype("<u4"), "count": count.astype("u1"), "lead": lead.astype("u1")},
                )
                for k, own in enumerate(packed):
                    rows.append(own | {"start": _steps(own["start"]), "passage": passages[cut[bounds[k]] : cut[bounds[k + 1]]]})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([(n, pa.int32() if n == "group" else pa.binary()) for n in rows[0]]))

    return run


_REPEATS = "_digest binary, start binary, count binary"


def _compare_passages(table: pa.Table) -> pa.Table:
    """Where the passages of one group have strings that a document with a smaller id has too.

    Equal passages are one text of the suffix construction, owned by their smallest id. A
    seed with a single passage needs none.
    """
    texts, entries = _unpack(table["texts"], "S16"), _unpack(table["entries"], "<u4")
    text, start = np.repeat(np.arange(len(texts)), entries), np.concatenate([_values(x) for x in table["start"].to_pylist()]).astype(np.int64)
    count = _unpack(table["count"], "u1").astype(np.int64)
    if table["group"][0].as_py() >= 0:
        entry, at = _repeated_strings(table, _unpack(table["owner"], "<i8")[text], count)
        at += start[entry]
        head = np.flatnonzero(np.concatenate([[True], (np.diff(entry) != 0) | (np.diff(at) != 1)])[: len(entry)])
        text, start, count = text[entry[head]], at[head], np.diff(np.append(head, len(entry)))
    cuts = np.flatnonzero(np.diff(text)) + 1
    rows = [
        {"_digest": texts[text[r[0]]].ljust(16, b"\0"), "start": start[r].astype("<u4").tobytes(), "count": count[r].astype("<u4").tobytes()}
        for r in (np.split(np.arange(len(text)), cuts) if len(text) else [])
    ]
    return pa.Table.from_pylist(rows, schema=_binary(["_digest", "start", "count"]))


def _repeated_strings(table: pa.Table, owner: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(passage, string in it) of every string that a smaller owner has too."""
    lead, data, length = _unpack(table["lead"], "u1"), _unpack(table["passage"], "u1"), count + LENGTH - 1
    begin = np.cumsum(length) - length
    seed = mix(_hashes(data, begin + lead, SEED_BYTES))
    _, sample, kind = np.unique(_passage_hashes(data, begin, length, seed), return_index=True, return_inverse=True)
    least = np.full(len(sample), NO_ID)
    np.minimum.at(least, kind, owner)
    # Passages whose seed others have too go through the construction.
    _, seed_of, kinds = np.unique(seed[sample], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(kinds[seed_of] > 1)
    one = sample[mixed]
    owners = least_owners(data, begin[one], length[one], lead[one], least[mixed], LENGTH)
    place = np.full(len(sample), -1)
    place[mixed] = begin[one]

    entry = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count)
    first = place[kind[entry]]
    smallest = np.where(first < 0, least[kind[entry]], owners[np.maximum(first, 0) + at])
    hit = np.flatnonzero(smallest < owner[entry])
    return entry[hit], at[hit]


_CUT = T.StructType([T.StructField("removed", T.LongType()), T.StructField("spans", T.LongType()), T.StructField("kept", T.BinaryType())])


@F.pandas_udf(_CUT)
def _cut(text: pd.Series, repeats: pd.Series, copy: pd.Series) -> pd.DataFrame:
    """The text's bytes without every byte that a repeated string covers; all are in a later copy."""
    out = []
    for value, own, whole in zip(text, repeats, copy, strict=True):
        data = value.encode()
        if whole and len(data) >= LENGTH:
            out.append((len(data), 1, b""))
            continue
        if own is None or not len(own):
            out.append((0, 0, data))
            continue
        change = np.zeros(len(data) + 1, dtype=np.int64)
        for r in own:
            start, count = np.frombuffer(r["start"], "<u4").astype(np.int64), np.frombuffer(r["count"], "<u4")
            np.add.at(change, start, 1)
            np.add.at(change, start + count + LENGTH - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        out.append((int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return pd.DataFrame(out, columns=["removed", "spans", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Documents without the bytes of any 50-byte string that a document with a smaller id has.

    Texts are compared as UTF-8 bytes, null as empty, and judged on the input: overlapping
    strings all count. Returns one row per document: the id, the columns in ``carry``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the remaining
    bytes; a cut may fall within a character). Rows with the same id don't shorten each
    other; null ids come last. An empty table gives an empty result.

    Copies of a text are settled by its digest. Otherwise every string has a seed that
    depends on the string alone. Seeds are packed and grouped to find those that different
    texts have; only the passages around them are cut out and compared, each group by
    suffixes sorted column by column. Groups are sized by the text they stand for. A passage
    in a large part of all documents is first reduced to one copy per slice of texts, and the
    strings around its ends are spread over the groups by their own bytes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Spark takes unhex for nullable and would filter only one of the two joins below, which
    # then could not share a shuffle.
    rows = docs.select(
        F.coalesce(F.unhex(F.md5(text)), F.lit(b"")).alias("_digest"), F.coalesce(F.col(id_col), F.lit(NO_ID)).alias("_id"), text.alias("_text"),
        *[F.col(c).alias(f"_c_{c}") for c in carry],
    )
    firsts = materialize(rows.groupBy("_digest").agg(F.min("_id").alias("_first"), F.max(F.octet_length("_text")).alias("_bytes")), "passage_texts")
    size = firsts.agg(F.coalesce(F.sum("_bytes"), F.lit(0))).first()[0]
    groups = 1 + size // TEXT_GROUP_BYTES
    seeded = rows.select("_digest", "_text").mapInArrow(_seeder(groups), _SEEDED)
    # A text has fewer runs than bytes, so no more than 2 ** 23 seeds can be common.
    repeated = seeded.groupBy("group").applyInArrow(_repeated_seeds(groups, max(COMMON_TEXTS, size >> 22)), _PACKED_RUNS)
    marks = materialize(repeated.groupBy("group").applyInArrow(_runs_by_text, _RUNS), "passage_seeds")
    common = np.frombuffer(b"".join(bytes(r.runs) for r in marks.where(F.length("_digest") == 0).select("runs").collect()), "<u4")
    # A run stands for its 17 strings on average and so for 66 bytes of passage.
    passage_bytes = 66 * marks.agg(F.coalesce(F.sum(F.length("runs")), F.lit(0))).first()[0] // 4
    # Only the first copy of a text is compared. Both joins use the id too, which spreads copies
    # over the tasks and lets them share one shuffle of the texts.
    first = firsts.withColumnRenamed("_first", "_id")
    marked = rows.join(marks.withColumnRenamed("runs", "_runs").join(first, "_digest"), ["_digest", "_id"])
    cutter = _passage_cutter(1 + passage_bytes // PASSAGE_GROUP_BYTES, common)
    passages = marked.select("_digest", "_id", "_text", "_runs").mapInArrow(cutter, _PASSAGES)
    repeats = passages.groupBy("group").applyInArrow(_compare_passages, _REPEATS)
    removed = repeats.groupBy("_digest").agg(F.collect_list(F.struct("start", "count")).alias("_repeats"))
    settled = first.join(removed, "_digest", "left").select("_digest", "_id", "_repeats", F.lit(True).alias("_is_first"))
    cut = rows.join(settled, ["_digest", "_id"], "left").withColumn("_cut", _cut("_text", "_repeats", F.col("_is_first").isNull()))
    return cut.select(
        F.when(F.col("_id") < NO_ID, F.col("_id")).alias(id_col),
        *[F.col(f"_c_{c}").alias(c) for c in carry],
        F.octet_length("_text").cast("bigint").alias("n_bytes"),
        F.col("_cut.removed").alias("n_removed"),
        F.col("_cut.spans").alias("n_spans"),
        F.col("_cut.kept").alias("kept"),
    )
