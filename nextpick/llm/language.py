"""Compression-based language identification.

Each language has a zstandard raw-content dictionary, which is simply sample text. A text is assigned the
language whose dictionary compresses it best, and is rejected if the margin over the runner-up is too small.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    make_valid_utf8,
    struct,
    substring,
    xxhash64,
)

from nextpick.llm.texts import map_text
from nextpick.operators.ordering import top_per_group
from nextpick.settings import Limit
from nextpick.sources.workspace import short_lived_scratch, materialize

UNDETERMINED = "und"

# Compress long texts in chunks; otherwise a text acts as its own dictionary and all languages tie.
_CHUNK_BYTES = 4096
# Padding that makes even very short inputs compressible; zstd would otherwise store them uncompressed.
_CHUNK_SUFFIX = bytes(48)
_COMPRESSION_LEVEL = 5
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language. Ties go to the earlier entry; ``fit`` puts the most common first."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls, docs: DataFrame, sample_texts: int = 400, excerpt_chars: int = 600
    ) -> "LanguageModel":
        """Fit a model on the (text, lang) rows that have a non-null language and at least one letter.

        Each dictionary contains ``excerpt_chars`` characters from the middle of each of up to ``sample_texts``
        distinct texts. Sampling is hash-based, so row order and duplicates do not affect the result.
        """
        spark = docs.sparkSession
        labelled = docs.select(
            col("lang").cast("string"), make_valid_utf8("text").alias("text")
        )
        labelled = labelled.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        labelled = labelled.withColumn("draw", xxhash64("text"))
        max_languages = Limit.MODEL_BYTES.of(spark) // (
            4 * sample_texts * excerpt_chars
        )
        excerpt_start = greatest(
            lit(1), ((length("text") - excerpt_chars) / 2).cast("int")
        )
        with short_lived_scratch(spark):
            text_hashes = materialize(
                labelled.select("lang", "draw").distinct(), "draws"
            )
            language_counts = (
                text_hashes.groupBy("lang")
                .count()
                .orderBy(desc("count"), "lang")
                .take(max_languages + 1)
            )
            if len(language_counts) > max_languages:
                raise ValueError(
                    f"Dictionaries for over {max_languages} languages may exceed {Limit.MODEL_BYTES.key}"
                )
            sampled_hashes = top_per_group(
                text_hashes, ["lang"], ["draw"], sample_texts
            )
            sample = labelled.join(broadcast(sampled_hashes), ["lang", "draw"])
            excerpts = (
                sample.select(
                    "lang", "draw", substring("text", excerpt_start, excerpt_chars)
                )
                .distinct()
                .collect()
            )
        by_language = defaultdict(list)
        for language, _, excerpt in sorted(excerpts):
            by_language[language].append(excerpt)
        return cls(
            {
                language: _normalise_text(" ".join(by_language[language]))
                for language, _ in language_counts
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``accepted`` columns, based only on each row's full ``text``.

        The score is the best language's relative reduction in compressed size over the runner-up, and a row
        is accepted if it is at least ``min_margin``. A single-language model scores 1. If the text is null
        or has no letters, or the model is empty, the row is labelled 'und' with score 0 and rejected.
        Existing columns with these three names are replaced; other columns pass through.
        """
        dictionaries = docs.sparkSession.sparkContext.broadcast(self.dictionaries)
        return_type = "struct<lang_pred: string, score: double, accepted: boolean>"
        prediction = map_text(
            col("text"),
            lambda: _build_classifier(dictionaries.value, min_margin),
            return_type,
        )
        input_df = docs.drop("lang_pred", "score", "accepted")
        return input_df.select(
            struct("*").alias("row"), prediction.alias("guess")
        ).select("row.*", "guess.*")


def _normalise_text(text: str) -> bytes:
    """Reduce text to lowercase, space-delimited words; case, digits and punctuation say little about the language."""
    return (
        b" " + b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split()) + b" "
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.center(len(content) + 16), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _build_classifier(
    dictionaries: dict[str, bytes], min_margin: float
) -> Callable[[str], tuple[str, float, bool]]:
    languages = list(dictionaries)
    compressors = [_build_compressor(content) for content in dictionaries.values()]

    def classify(text: str) -> tuple[str, float, bool]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        data = _normalise_text(text)
        chunks = [
            data[start : start + _CHUNK_BYTES] + _CHUNK_SUFFIX
            for start in range(0, len(data), _CHUNK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in compressors
        ]
        best_size, *other_sizes = sorted(sizes)
        margin = 1 - best_size / other_sizes[0] if other_sizes else 1.0
        return languages[sizes.index(best_size)], margin, margin >= min_margin

    return classify
