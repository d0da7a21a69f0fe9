"""Language identification by cross-parsing a text against a labelled sample of each language.

A text parses into fewer phrases against a sample in its own language. Encoding a phrase costs
the logarithm of the sample's length, so phrase count times that cost estimates the cross-entropy,
which is comparable across samples of different lengths.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortroom.common.ranking import top_n_per_group
from sortroom.common.scaling import collect_bounded
from sortroom.common.scratch import materialize, staged
from sortroom.llm import batches, cross_parsing
from sortroom.llm.documents import repartition_small_input, text_or_empty

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 250
SCORED_BYTES = 2

_BATCH_BYTES = 8 << 20
_PREDICTIONS_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, bits_per_byte double"
)


@dataclass(frozen=True)
class LanguageModels:
    """The sorted `languages`, with a suffix automaton and a per-phrase cost in bits for each."""

    languages: list[str]
    automata: list[np.ndarray]
    bits_per_phrase: np.ndarray


def fit_languages(
    docs: DataFrame, max_documents: int = 400, sample_bytes: int = 128 << 10
) -> LanguageModels:
    """Fit models on a sample of the rows with a non-null `lang` and a letter in `text`.

    The sample is bounded: for each language, at most `max_documents` distinct texts are sampled by
    hash and added while they fit in `sample_bytes`. Texts larger than an eighth of that budget rank
    last, so no single text dominates the sample. Texts are never truncated: if none fits, the
    shortest is used in full. Raises an error if there are more than `MAX_LANGUAGES` languages.
    """
    text = F.make_valid_utf8(text_or_empty())
    clamped_size = F.greatest(F.octet_length("text"), F.lit(sample_bytes // 8))
    labelled = (
        docs.filter(F.col("lang").isNotNull() & text_or_empty().rlike(LETTER_PATTERN))
        .select(F.col("lang").cast("string"), text.alias("text"))
        .withColumns({"bulk": clamped_size, "draw": F.xxhash64("text")})
    )
    candidates = labelled.select(
        "lang", "bulk", "draw", F.octet_length("text").alias("n_bytes")
    )
    sampled_keys = materialize(
        top_n_per_group(candidates.distinct(), "lang", ["bulk", "draw"], max_documents)
        .withColumn(
            "up_to", F.sum("n_bytes").over(Window.partitionBy("lang").orderBy("place"))
        )
        .filter((F.col("up_to") <= sample_bytes) | (F.col("place") == 1))
    )
    collect_bounded(sampled_keys.select("lang").distinct(), "languages", MAX_LANGUAGES)
    sample = labelled.join(
        F.broadcast(sampled_keys), ["lang", "draw"], "semi"
    ).distinct()
    automata = sample.groupBy("lang").applyInArrow(
        _build_language_automaton, "lang string, n_bytes bigint, edges binary"
    )
    with staged(automata) as staged_automata:
        rows = sorted(staged_automata.collect())
    return LanguageModels(
        [row.lang for row in rows],
        [np.frombuffer(row.edges, "<i4").reshape(-1, 3) for row in rows],
        np.log2([row.n_bytes + 256 for row in rows]),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return `doc_id`, the lowest-cost language `lang_pred`, `score` and `bits_per_byte` per row.

    The score is that language's normalised probability, derived from the per-byte costs over
    `SCORED_BYTES` bytes, so mixed-language text scores low regardless of length. Ties go to the
    language that sorts first. Texts that are null or contain no letter get `und` with score 0, as
    do all texts if `models` has no languages.
    """
    languages = pa.array(models.languages)
    bits_per_phrase = models.bits_per_phrase
    automata = docs.sparkSession.sparkContext.broadcast(models.automata)

    def predict(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_size(record_batches, _BATCH_BYTES):
            texts = cross_parsing.normalise(batch["text"])
            n_bytes = np.diff(batches.to_byte_buffers(texts)[1])
            is_empty = n_bytes == 0
            bits = (
                cross_parsing.count_phrases(texts, automata.value)
                * bits_per_phrase[:, None]
            )
            bits /= np.maximum(n_bytes, 1)
            min_bits = bits.min(axis=0)
            odds = np.exp2(SCORED_BYTES * (min_bits - bits))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": languages.take(
                        pa.array(bits.argmin(axis=0), mask=is_empty)
                    ),
                    "score": pa.array(1 / odds.sum(axis=0), mask=is_empty),
                    "bits_per_byte": pa.array(min_bits, mask=is_empty),
                }
            )

    text = F.when(
        text_or_empty().rlike(LETTER_PATTERN), F.make_valid_utf8(text_or_empty())
    ).otherwise("")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    if models.languages:
        predictions = repartition_small_input(texts).mapInArrow(
            predict, _PREDICTIONS_SCHEMA
        )
    else:
        predictions = texts.to(StructType.fromDDL(_PREDICTIONS_SCHEMA))
    return predictions.fillna({"lang_pred": UNDETERMINED, "score": 0.0})


def _build_language_automaton(sample: pa.Table) -> pa.Table:
    texts = cross_parsing.normalise(sample.sort_by("draw")["text"].combine_chunks())
    # Normalised text never contains a NUL byte, so no phrase can span two texts.
    joined = b"\0".join(texts.to_pylist())
    edges = cross_parsing.suffix_automaton(joined).astype("<i4").tobytes()
    return pa.table(
        {"lang": sample["lang"][:1], "n_bytes": [len(joined)], "edges": [edges]}
    )
