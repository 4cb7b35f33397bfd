"""Language identification by compression.

For each language, passages of labelled documents make a raw-content dictionary for zstandard. A
text is compressed with every dictionary, and the language whose dictionary leaves the fewest bytes
wins: it shares the most letter sequences with the text. Long texts are compressed in chunks, so
that a text's own repetitions don't hide the differences between dictionaries.

A text that is null or has no letter is undetermined (``und``) with score 0. Equal sizes go to the
language with more labelled texts, with a low score. Labels that are null teach nothing; without any
labelled text, every text is undetermined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.llm.tables import extended, slices

UNDETERMINED = "und"
#: The model is fitted on so many different texts a language at most, and on a passage of so many characters of each.
SAMPLE_DOCS = 400
SAMPLE_BYTES = 1000
CHUNK_CHARS = 4000
#: Short texts are compressed harder, as every byte counts in them.
LEVEL, SHORT_LEVEL, SHORT_CHARS = 3, 19, 400
_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    """The words of a text in lower case: marks, digits and capitals say little of a language."""
    return _OTHER.sub(" ", text.lower()).strip()


def language_dictionaries(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_bytes: int = SAMPLE_BYTES) -> dict[str, bytes]:
    """Training passages by language, from ``text`` and ``lang`` of a bounded sample of documents.

    Copies of a text count once. A passage can lie anywhere in its text, so that headers which many
    texts share don't crowd out what follows. Languages with more labelled texts come first.
    """
    keyed = labelled.where("lang is not null and text is not null").select("lang", F.xxhash64("text").alias("key"), "text")
    drawn = Window.partitionBy("lang").orderBy("key")
    chosen = keyed.select("lang", "key").distinct().withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= sample_docs).drop("n")
    start = F.pmod("key", F.greatest(F.length("text") - sample_bytes, F.lit(0)) + 1).cast("int") + 1
    passages = (
        keyed.join(F.broadcast(chosen), ["lang", "key"])  # bounded by sample_docs for each language
        .select("lang", "key", F.substring("text", start, F.lit(sample_bytes)).alias("text"))
        .distinct()
        .orderBy("lang", "key")
        .collect()
    )
    common = keyed.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    out: dict[str, list[bytes]] = {row.lang: [] for row in common}
    for row in passages:
        out[row.lang].append(letters(row.text).encode())
    return {lang: b" ".join(texts) for lang, texts in out.items()}


def _compressors(dictionaries: dict[str, bytes]) -> list:
    import zstandard

    def compressor(content: bytes, level: int):
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level=level, dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False)

    return [(lang, compressor(content, LEVEL), compressor(content, SHORT_LEVEL)) for lang, content in dictionaries.items()]


def classify(text: str | None, compressors: list) -> tuple[str, float]:
    """The language of a text, and how surely: equal sizes share the score, each byte of margin halves a rival's part."""
    text = letters(text or "")
    if not compressors or not text:
        return UNDETERMINED, 0.0
    chunks = [text[i : i + CHUNK_CHARS].encode() for i in range(0, len(text), CHUNK_CHARS)]
    kind = 2 if len(text) <= SHORT_CHARS else 1
    sizes = [sum(len(c[kind].compress(chunk)) for chunk in chunks) for c in compressors]
    best = min(sizes)
    return compressors[sizes.index(best)][0], 1 / sum(2.0 ** max(best - s, -60) for s in sizes)


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The columns of ``docs`` with ``lang_pred`` and ``lang_score``, from ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(shared.value)
        for batch in slices(batches):
            found = [classify(t.as_py(), compressors) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"],
            )

    plain = docs.drop("lang_pred", "lang_score")
    return plain.mapInArrow(run, extended(plain.schema, lang_pred="string", lang_score="double"))


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], min_score: float) -> DataFrame:
    """Drop the documents whose language can't be told, or only by a narrow margin."""
    return identify_language(docs, dictionaries).where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= min_score)).select(docs.columns)
