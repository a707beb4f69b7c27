"""Which licences a document names, by ordered signature rules."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from reelbeam.llm.license_rules import FORMS, Rule, signature_rules

DETECTION = StructType(
    [
        StructField("label", StringType()),
        StructField("form", StringType()),
        StructField("start", LongType()),
        StructField("end", LongType()),
        StructField("confidence", DoubleType()),
        StructField("base", BooleanType()),
    ]
)
_ARROW_DETECTIONS = pa.list_(
    pa.struct(
        [("label", pa.string()), ("form", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("confidence", pa.float64()), ("base", pa.bool_())]
    )
)
#: Everything ASCII but letters and digits separates words; bytes of other characters stay.
NORMALISE = bytes(
    ord(chr(b).lower()) if b >= 0x80 or chr(b) in string.ascii_letters + string.digits else 0x20 for b in range(256)
)


def normalised_words(text: str) -> list[bytes]:
    """The words of ``text`` in lower case; only A-Z change."""
    return text.encode().translate(NORMALISE).split()


class LicenceScanner:
    """Runs the rules over texts; a rule's pattern is tried only where its keyword occurs."""

    def __init__(self, rules: Sequence[Rule]):
        self.by_keyword = defaultdict(list)
        for order, rule in enumerate(rules):
            self.by_keyword[rule.keyword].append((order, rule))
        self.forms = list(FORMS)

    def detections(self, words: list[bytes]) -> list[dict]:
        """Matches in text order; ``start`` and ``end`` count words, the end exclusive."""
        if self.by_keyword.keys().isdisjoint(words):
            return []
        text = b" " + b" ".join(words) + b" "
        found = [
            (m.start(), m.end(), order, rule)
            for keyword in self.by_keyword.keys() & words
            for order, rule in self.by_keyword[keyword]
            for m in rule.pattern.finditer(text)
        ]
        if not found:
            return []
        # A match that contains another one stands before it.
        found.sort(key=lambda d: (d[0], -d[1], d[2]))
        spaces = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 0x20)
        starts = np.searchsorted(spaces, [d[0] for d in found]) - 1
        ends = np.searchsorted(spaces, [d[1] for d in found])
        reach = [0] * len(self.forms)  # how far the matches of each form seen so far extend
        kept = []
        for (_, end, _, rule), first, last in zip(found, starts.tolist(), ends.tolist(), strict=True):
            form = self.forms.index(rule.form)
            if rule.base or max(reach[: form + 1]) < end:
                kept.append(
                    {"label": rule.label, "form": rule.form, "start": first, "end": last, "confidence": FORMS[rule.form], "base": rule.base}
                )
            if not rule.base:
                reach[form] = max(reach[form], end)
        return kept


def licence_detections(docs: DataFrame, text_col: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Every document's licence mentions.

    Returns the columns in ``carry``, ``n_words`` and ``detections``: (label, form, start, end,
    confidence, base) in text order, positions counting words from 0. Where a match lies inside
    another one of an equal or stronger form, only the outer one stays; matches of the base
    phrases always stay. Null and empty texts have no words and no detections, repeated rows
    are reported each, an empty table gives an empty result and other columns are ignored.
    """
    rows = docs.select(F.struct(*carry).alias("carried"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["carried"], StructField("n_words", LongType()), StructField("detections", ArrayType(DETECTION))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(signature_rules())
        for batch in batches:
            counts, detections = [], []
            for text in batch.column("text"):
                words = normalised_words(text.as_py() or "")
                counts.append(len(words))
                detections.append(scanner.detections(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), pa.array(counts, pa.int64()), pa.array(detections, _ARROW_DETECTIONS)],
                names=["carried", "n_words", "detections"],
            )

    return rows.mapInArrow(scan, schema).select("carried.*", "n_words", "detections")
