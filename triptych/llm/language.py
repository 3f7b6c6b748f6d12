"""Language identification by compression.

Text compresses best after text of its own language. Each language has a zstandard
dictionary of raw sample text; a document is compressed with every dictionary in
turn, and the one that makes it smallest names its language. If the runner-up
comes within a chosen margin, the document can be left undecided.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triptych.llm import words as W

UNDECIDED = "und"
# Documents that a language's sample is taken from, and about how many bytes it has in all:
# together they bound what is gathered and sent to the tasks.
SAMPLE_DOCUMENTS = 200
DICTIONARY_BYTES = 128_000
# A long text is compressed in blocks, so that each block leans on the dictionary, not on the text before it.
BLOCK_BYTES = 1_024
# Short matches are what tells languages apart. A text whose two best languages are
# closer than this is compressed again with a more thorough search for them.
CLOSE = 0.05
_SEARCHES = (
    {"strategy": zstandard.STRATEGY_FAST, "min_match": 3, "hash_log": 16, "chain_log": 16, "search_log": 4},
    {"strategy": zstandard.STRATEGY_LAZY2, "min_match": 4, "hash_log": 17, "chain_log": 17, "search_log": 6},
)

_LETTER = regex.compile(r"\p{L}")


def learn(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, dictionary_bytes: int = DICTIONARY_BYTES
) -> dict[str, bytes]:
    """A dictionary of sample text for each ``lang`` in ``docs``.

    Up to ``sample_documents`` of a language, picked by a hash of ``doc_id``, each give a
    passage from anywhere in their text, an equal part of ``dictionary_bytes``. Rows with a
    null ``lang`` or text teach nothing.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("lang").cast("string").alias("lang"), F.xxhash64("doc_id").alias("pick")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    # A bounded number of hashes for each language, so the broadcast is small.
    picked = known.withColumn("place", place).where(F.col("place") <= sample_documents).select("lang", "pick").distinct()
    # The characters that the document's part of the dictionary holds, and where they start.
    length = F.char_length("text")
    part = F.ceil(length * F.lit(dictionary_bytes / sample_documents) / F.greatest(F.octet_length("text"), F.lit(1)))
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(length - part + 1, F.lit(1))) + 1
    passage = F.substring(F.col("text"), start.cast("int"), part.cast("int"))
    samples = (
        docs.select("lang", F.xxhash64("doc_id").alias("pick"), passage.alias("text"))
        .join(F.broadcast(picked), ["lang", "pick"])
        .where("text IS NOT NULL")
        .orderBy("lang", "pick", "text")
        .toArrow()
        .to_pydict()
    )
    texts: dict[str, list[str]] = {}
    for lang, text in zip(samples["lang"], samples["text"]):
        texts.setdefault(lang, []).append(text.lower())
    return {lang: "\n".join(found).encode("utf-8", "replace") for lang, found in texts.items()}


def _compressor(sample: bytes, search: dict[str, int]):
    prepared = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, target_length=16, write_content_size=False, write_checksum=False, write_dict_id=False, **search
    )
    prepared.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=prepared, compression_params=settings).compress


def _identifier(dictionaries: dict[str, bytes], margin: float):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quick, thorough = ({lang: _compressor(d, search) for lang, d in dictionaries.items()} for search in _SEARCHES)

        def best(blocks: list[bytes], compress: dict) -> tuple[float, str]:
            sizes = sorted((sum(len(c(b)) for b in blocks), lang) for lang, c in compress.items())
            return 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0, sizes[0][1]

        def of(text: str | None) -> tuple[str, float]:
            if not text or not dictionaries or not _LETTER.search(text):
                return UNDECIDED, 0.0
            data = text.lower().encode("utf-8", "replace")
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            lead, lang = best(blocks, quick)
            if lead < CLOSE:
                lead, lang = best(blocks, thorough)
            return (lang if lead >= margin else UNDECIDED), lead

        for batch in batches:
            for part in W.slices(batch, "text"):
                found = [of(t) for t in part.column("text").to_pylist()]
                yield pa.record_batch(
                    {
                        "rest": part.column("rest"),
                        "lang_pred": pa.array([lang for lang, _ in found], type=pa.string()),
                        "lang_margin": pa.array([lead for _, lead in found], type=pa.float64()),
                    }
                )

    return identify


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.0) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_margin``.

    The margin, 0 to 1, is how much smaller the best dictionary makes the text than
    the second best. Texts below ``margin`` are ``und``, as are null texts and texts
    without a letter, whose margin is 0. A tie goes to the first language by name.
    Only ``text`` is looked at. Input columns called as the two added ones are
    replaced; all others pass through, and repeated rows are judged each.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_margin")]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)]).alias("rest"),
        F.col("text").cast("string").alias("text"),
    )
    result = StructType([rows.schema["rest"]]).add("lang_pred", "string").add("lang_margin", "double")
    return rows.mapInArrow(_identifier(dictionaries, margin), result).select(
        *[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(kept)], "lang_pred", "lang_margin"
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a fifth of the ids teach nothing and can measure the result."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return identify_language(docs.select("doc_id", "text"), learn(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_margin").alias("score")
    )
