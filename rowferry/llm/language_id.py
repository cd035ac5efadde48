"""Language identification based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).

The character n-grams of a text's words are hashed into buckets, their embeddings are averaged, and a linear softmax
classifier predicts the language. The model is trained by stochastic gradient descent on a bounded sample of labelled
rows, and applied to every text in full.

Part of the sample is held out to calibrate rejection. It is used to fit a length-dependent temperature, so that
scores are calibrated probabilities, and to measure subword coverage (the fraction of subwords seen in training) for
the trained languages. A text is rejected if its score is low or its coverage is far below that baseline.

Null texts and texts without letters are labelled ``und`` with score 0 and rejected. With no labelled training data,
every text is ``und`` with score 0, and only those without letters are rejected. Ties are broken alphabetically by
language. Texts are never truncated for prediction. Each input row produces one output row.
Empty input gives an empty result, and extra columns do not interfere, whatever their names.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import groupby, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.llm.corpus import deterministic_uniform
from rowferry.llm.tasks import map_texts
from rowferry.operators.salting import broadcast_or_salted_join
from rowferry.session import stage_as_table

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4

_CHARS_AT_ONCE = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Every Nth example is held out for calibration, and used both in full and truncated to each of these lengths.
_HELD_BACK = 8
_CALIBRATION_CHARS = (8, 24, 80, 240)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        max_examples: Maximum sample size, split evenly across languages.
        example_chars: Maximum length of each example, taken from a seeded random offset in its text.
        steps: Number of SGD updates, each on a random slice of one example's subwords.
    """

    max_examples: int = 12_000
    example_chars: int = 600
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 20_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, whose size is determined by its bucket count and embedding dimensions.

    Attributes:
        embeddings: One row per bucket. The last column is 1 for buckets seen in training.
        output: Output layer weights that map an averaged embedding to one logit per language.
        sharpness, length_power, longest: Logits are multiplied by ``sharpness * subwords ** length_power``, with the
            subword count capped at ``longest``.
        min_familiarity: Subword coverage below which a text is rejected as an unknown language.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    longest: int = 1
    min_familiarity: float = 0.0

    def evidence(self, text: str) -> tuple[np.ndarray, float, int]:
        """Return the uncalibrated logits, the subword coverage and the subword count."""
        total = np.zeros(self.embeddings.shape[1])
        count = 0
        for buckets in hash_subwords(text, len(self.embeddings).bit_length() - 1):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        mean = total / max(count, 1)
        return mean[:-1] @ self.output, mean[-1], count

    def predict(self, text: str | None, min_score: float) -> tuple[str, float, bool]:
        """Return the predicted language, its calibrated probability, and whether the text is rejected."""
        has_letter = any(map(str.isalpha, text or ""))
        if not has_letter or not self.languages:
            return UNDETERMINED, 0.0, not has_letter
        logits, coverage, count = self.evidence(text)
        probabilities = _softmax(
            logits * self.sharpness * min(count, self.longest) ** self.length_power
        )
        score = float(probabilities.max())
        return (
            self.languages[probabilities.argmax()],
            score,
            bool(score < min_score or coverage < self.min_familiarity),
        )


def train_language_model(
    labelled_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on a sample of the labelled rows that contain a letter. Only the text and label columns affect the model."""
    rows = labelled_df.select(
        *alias_columns(
            text=F.col(text_column).cast("string"),
            label=F.col(label_column).cast("string"),
        )
    )
    rows = rows.where(F.isnotnull("label") & F.col("text").rlike(r"\p{L}"))
    label_counts = stage_as_table(
        rows.groupBy("label").agg(F.approx_count_distinct("text").alias("texts"))
    )
    quota = config.max_examples / max(label_counts.count(), 1)

    max_offset = F.greatest(F.length("text") - config.example_chars, F.lit(0))
    start = (deterministic_uniform(config.seed + 1, "text") * max_offset).cast(
        "int"
    ) + 1
    excerpt = F.substr("text", start, F.lit(config.example_chars))
    sampled_df = broadcast_or_salted_join(rows, label_counts, ["label"], "inner")
    sampled_df = sampled_df.withColumn(
        "rank", deterministic_uniform(config.seed, "text") * F.col("texts")
    )
    sampled_df = (
        sampled_df.where(F.col("rank") < quota)
        .select("rank", "label", excerpt.alias("text"))
        .distinct()
    )
    sample = (
        sampled_df.orderBy(*sampled_df.columns).limit(config.max_examples).collect()
    )
    return fit([(label, text) for _, label, text in sample], config)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, most likely language ``lang_pred``, ``score`` and ``rejected`` flag."""
    predictions = docs.select(
        *alias_columns(
            id=id_column,
            prediction=_predict_language(docs, model, min_score, text_column),
        )
    )
    return predictions.select(F.col("id").alias(id_column), "prediction.*")


def drop_rejected(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter out the rows that the model rejects, preserving all columns."""
    return docs.where(
        ~_predict_language(docs, model, min_score, text_column)["rejected"]
    )


def hash_subwords(text: str, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all lower-cased character n-grams in bounded chunks. Word boundaries count as characters."""
    padded = f" {text}{' ' * MAX_SUBWORD_LENGTH}"
    for start in range(0, len(text) + 1, _CHARS_AT_ONCE):
        chunk = padded[start : start + _CHARS_AT_ONCE + MAX_SUBWORD_LENGTH - 1]
        letters = _build_letter_table().take(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        )
        in_word = letters != 0
        size = len(letters) - MAX_SUBWORD_LENGTH + 1
        hashes = (letters[:size] + 1) * _HASH_MULTIPLIER
        ngram_hashes = [hashes[in_word[:size]]]
        is_valid = in_word[:size] | in_word[1 : size + 1]
        for offset in range(1, MAX_SUBWORD_LENGTH):
            hashes = (
                hashes ^ hashes >> 15 ^ letters[offset : offset + size]
            ) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes[is_valid])
            is_valid &= in_word[offset : offset + size]
        yield np.concatenate(ngram_hashes) >> 32 - bucket_bits


def fit(examples: Sequence[tuple[str, str]], config: TrainingConfig) -> LanguageModel:
    """Train and calibrate a model on (language, text) pairs."""
    valid_examples = sorted(
        (pair for pair in examples if any(map(str.isalpha, pair[1]))),
        key=lambda pair: pair[0],
    )
    texts_by_language = {
        language: [text for _, text in pairs]
        for language, pairs in groupby(valid_examples, lambda pair: pair[0])
    }
    train_set, holdout_set = [], []
    for label, texts in enumerate(texts_by_language.values()):
        for position, text in enumerate(texts, 1):
            (train_set if position % _HELD_BACK else holdout_set).append((label, text))

    embeddings, output = _run_gradient_descent(
        train_set, len(texts_by_language), config
    )
    # Project the embeddings onto the subspace used by the output layer, which is small when there are few languages.
    basis, output = np.linalg.qr(output)
    table = np.column_stack([embeddings[:, :-1] @ basis, embeddings[:, -1]]).astype(
        np.float32
    )
    model = LanguageModel(list(texts_by_language), table, output)
    if holdout_set:
        coverages = [model.evidence(text)[1] for _, text in holdout_set]
        model = replace(model, min_familiarity=float(np.quantile(coverages, 0.01)) / 2)
    return (
        _calibrate_temperature(model, holdout_set or train_set) if train_set else model
    )


def _run_gradient_descent(
    examples: list[tuple[int, str]], num_languages: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and output layer by SGD. Embeddings start at zero so unseen subwords favour no language."""
    rng = np.random.default_rng(config.seed)
    table = np.zeros((2**config.bucket_bits, config.dimensions + 1), np.float32)
    embeddings = table[:, :-1]
    output = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, num_languages)
    ).astype(np.float32)
    bags = [
        rng.permutation(np.concatenate([*hash_subwords(text, config.bucket_bits)]))
        for _, text in examples
    ]
    for bag in bags:
        table[bag, -1] = 1

    steps = min(config.steps, 100 * len(examples))
    for step, (example_draw, offset_draw, size_draw) in enumerate(
        rng.random((steps, 3)).tolist()
    ):
        example_index = int(example_draw * len(examples))
        size = int(16 * 16**size_draw)
        start = int(offset_draw * max(len(bags[example_index]) - size, 0))
        buckets = bags[example_index][start : start + size]
        hidden = embeddings[buckets].mean(axis=0)
        error = -_softmax(hidden @ output)
        error[examples[example_index][0]] += 1
        error *= config.learning_rate * (1 - step / steps)
        embeddings[buckets] += output @ error
        output += np.outer(hidden, error) / len(buckets)
    return table, output


def _calibrate_temperature(
    model: LanguageModel, examples: list[tuple[int, str]]
) -> LanguageModel:
    """Return the model with the temperature minimising log loss. Labels are smoothed by one error, as in Platt scaling."""
    samples = [
        (label, model.evidence(text[:max_chars]))
        for label, text in examples
        for max_chars in (*_CALIBRATION_CHARS, None)
    ]
    logits = np.stack([evidence[0] for _, evidence in samples])
    counts = np.array([[max(evidence[2], 1)] for _, evidence in samples])
    targets = (
        np.eye(len(model.languages))[[label for label, _ in samples]] + 1 / logits.size
    )

    def log_loss(params: tuple[float, float]) -> float:
        sharpness, length_power = params
        return -(
            targets
            * np.log(_softmax(logits * sharpness * counts**length_power) + 1e-300)
        ).sum()

    sharpness, length_power = min(
        product(np.geomspace(0.01, 10, 25).tolist(), (0, 0.2, 0.4, 0.6, 0.8)),
        key=log_loss,
    )
    return replace(
        model, sharpness=sharpness, length_power=length_power, longest=int(counts.max())
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, min_score: float, text_column: str
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, rejected boolean"
    texts = F.col(text_column).cast("string")
    return map_texts(
        docs, texts, lambda text: broadcast_model.value.predict(text, min_score), schema
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table from code point to lower-case code point for letters and marks, and to 0 otherwise."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ),
        np.uint32,
    )
