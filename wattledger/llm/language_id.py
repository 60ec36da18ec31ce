"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from each lowercased word, padded with a space on either side, and counted
over all training documents. The model is a single matrix of log-probabilities whose size is
independent of the corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.tables import select_with_row_struct, utf8_bytes_expr
from wattledger.llm.text_arrays import LETTER, MARK, TextBuffer, TextReader

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
HASH_BITS = 17
N_FEATURES = 1 << HASH_BITS
# Together with N_FEATURES, this caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256

# A language's "familiar" features are the most frequent ones that cover this share of its n-grams.
FAMILIAR_NGRAM_COVERAGE = 0.95

# Zero-weight sentinel feature for positions where no n-gram starts.
_NO_FEATURE = 0
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray  # Indexed by (language, feature).
    familiar_from: (
        np.ndarray
    )  # Minimum log-probability of a familiar feature, per language.
    usual_shares: (
        np.ndarray
    )  # Expected share of familiar n-grams in unseen text, per language.

    def classify(
        self, reader: TextReader, texts: list[bytes]
    ) -> tuple[np.ndarray, ...]:
        """Return each text's most likely language, its posterior probability and the fit score."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), *np.zeros((2, len(texts)))
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        n_familiar, n_expected = np.zeros((2, len(texts)))
        has_letter = np.zeros(len(texts), bool)
        for chunk in reader.stretches(texts):
            max_kinds = np.maximum.reduceat(chunk.kinds, chunk.offsets)
            has_letter[chunk.owners[max_kinds >= LETTER]] = True
            # Features are the column indices of a sparse matrix whose rows start at the offsets.
            features = np.array(list(_ngram_features(chunk)))
            sums = np.array(
                [
                    _sum_per_segment(log_probs.take(features), chunk)
                    for log_probs in self.log_probabilities
                ]
            )
            np.add.at(log_likelihoods.T, chunk.owners, sums.T)
            familiar, expected = self._familiarity(chunk, features, sums.argmax(axis=0))
            np.add.at(n_familiar, chunk.owners, familiar)
            np.add.at(n_expected, chunk.owners, expected)
        # Every n-gram length covers the same characters, so average them to avoid overcounting.
        log_joint = log_likelihoods / MAX_NGRAM_LENGTH + self.log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        predicted = np.array(self.languages, object)[log_joint.argmax(axis=0)]
        fit = np.minimum(n_familiar / np.maximum(n_expected, 1), 1)
        return (
            np.where(has_letter, predicted, UNDETERMINED),
            posterior * has_letter,
            fit * has_letter,
        )

    def _familiarity(
        self, chunk: TextBuffer, features: np.ndarray, language_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's observed and expected counts of familiar n-grams."""
        rows = np.repeat(
            language_indices, np.diff(chunk.offsets, append=len(chunk.kinds))
        )
        weights = self.log_probabilities.take(features + rows * N_FEATURES)
        is_familiar = (weights >= self.familiar_from.take(rows)) & (weights != 0)
        n_ngrams = _sum_per_segment(features != _NO_FEATURE, chunk)
        return (
            _sum_per_segment(is_familiar, chunk),
            n_ngrams * self.usual_shares[language_indices],
        )


def fit_language_model(
    labelled_docs: DataFrame, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full texts in `labelled_docs` (text, lang), skipping rows with either null."""
    examples = labelled_docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    doc_counts = Counter(dict(examples.groupBy("lang").count().head(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(doc_counts))
    totals = (
        examples.selectExpr("lang", f"{utf8_bytes_expr('text')} AS text")
        .mapInArrow(_count_ngrams, "lang string, feature int, count bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), N_FEATURES))
    rows = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[rows.to_numpy(), totals["feature"].to_numpy()] = totals["count"].to_numpy()
    # Ignore n-grams unseen in every language: smoothing would favour the one with the least data.
    is_known = counts.any(axis=0)
    smoothed = counts[:, is_known] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_known] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    log_priors = np.log(
        [doc_counts[language] / doc_counts.total() for language in languages]
    )
    thresholds, expected_shares = np.zeros((2, len(languages)), np.float32)
    for row, freqs in enumerate(counts):
        by_freq = np.argsort(-freqs)
        cutoff = by_freq[
            freqs[by_freq].cumsum().searchsorted(FAMILIAR_NGRAM_COVERAGE * freqs.sum())
        ]
        thresholds[row] = log_probabilities[row, cutoff]
        # Leave-one-out estimate: an n-gram seen once would be unknown if its text were held out.
        expected_shares[row] = freqs[freqs >= max(freqs[cutoff], 2)].sum() / max(
            freqs.sum(), 1
        )
    return LanguageModel(
        languages, log_priors, log_probabilities, thresholds, expected_shares
    )


def predict_language(
    spark: SparkSession, model: LanguageModel, text_col: str = "text"
) -> Column:
    """Return a struct column of `lang_pred`, `score` and `fit` for the full text in `text_col`.

    `score` ranges from 0 to 1 and only compares the known languages. `fit` measures whether the
    text resembles any of them: its share of familiar n-grams divided by the share expected for the
    language, capped at 1. Texts that are null or have no letters get `und` with score 0, as do all
    texts if the model has no languages. Ties go to the first language in code point order.
    """
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double, fit double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        reader = TextReader()
        for texts in batches:
            languages, *scores = local_model.classify(reader, texts.to_pylist())
            fields = [pa.array(languages, pa.string()), *map(pa.array, scores)]
            yield pa.StructArray.from_arrays(fields, ["lang_pred", "score", "fit"])

    return predict_udf(F.expr(utf8_bytes_expr(text_col)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id and the `predict_language` fields for every row of `docs`, regardless of id.

    Other columns are ignored, and empty input returns no rows.
    """
    prediction = predict_language(docs.sparkSession, model).alias("found")
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.8, min_fit: float = 0.6
) -> DataFrame:
    """Return the rows of `docs` that meet both `min_score` and `min_fit`, keeping all columns.

    If `docs` has a `lang` column, its nulls are filled with the prediction. Raises `ValueError` if
    the model has no languages, since every row would be dropped.
    """
    if not model.languages:
        raise ValueError("No text has a language label to learn from")
    prediction = predict_language(docs.sparkSession, model, "row.text")
    # Use a generator so that the UDF is evaluated once for both the filter and the new label.
    scored = select_with_row_struct(docs).select("row", F.inline(F.array(prediction)))
    scored = scored.filter((F.col("score") >= min_score) & (F.col("fit") >= min_fit))
    if "lang" in docs.columns:
        scored = scored.withColumn(
            "row", scored.row.withField("lang", F.nvl("row.lang", "lang_pred"))
        )
    return scored.select("row.*")


def _sum_per_segment(values: np.ndarray, chunk: TextBuffer) -> np.ndarray:
    """Sum `values`, indexed by (n-gram length, position), over each segment of `chunk`."""
    return np.add.reduceat(values.sum(axis=0, dtype=np.float32), chunk.offsets)


def _ngram_features(chunk: TextBuffer) -> Iterator[np.ndarray]:
    """Yield, for each n-gram length, the feature index of the n-gram starting at each position."""
    size = len(chunk.kinds)
    is_letter = np.pad(chunk.kinds >= MARK, (0, MAX_NGRAM_LENGTH))
    symbols = np.pad(chunk.folded, (0, MAX_NGRAM_LENGTH)) * is_letter + np.uint32(1)
    hashes = np.zeros(size, np.uint32)
    has_letter_interior = np.ones(size, bool)
    for last in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15) + symbols[last : last + size]) * np.uint32(
            _HASH_MULTIPLIER
        )
        if last < 2:
            is_ngram = is_letter[:size] | is_letter[last : last + size]
        else:
            is_ngram = has_letter_interior = (
                has_letter_interior & is_letter[last - 1 : last - 1 + size]
            )
        yield ((hashes >> 32 - HASH_BITS) * is_ngram).astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language within a partition, pre-aggregating before the shuffle."""
    reader = TextReader()
    counts = defaultdict(lambda: np.zeros(N_FEATURES, np.int64))
    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language[language].append(text)
        for language, examples in texts_by_language.items():
            for chunk in reader.stretches(examples):
                for features in _ngram_features(chunk):
                    np.add.at(counts[language], features, 1)
    for language, totals in counts.items():
        totals[_NO_FEATURE] = 0
        seen = np.flatnonzero(totals).astype(np.int32)
        labels = pa.repeat(language, len(seen))
        yield pa.record_batch({"lang": labels, "feature": seen, "count": totals[seen]})
