"""A sentence-level SVM toxicity classifier with a subsequence string kernel.

The kernel of two sentences is the sum of a :class:`SubsequenceKernel` over their distinct words. Under a Nystroem
approximation with words as landmarks, a sentence's margin reduces to a sum of per-word weights, which each
task computes once and caches. A text's score is the maximum score of its sentences.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import batched, chain
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.llm.arrays import map_chunks, concat_ranges, to_lists
from millrace.llm.frames import bounded_sample, valid_utf8_text
from millrace.llm.string_kernel import Landmarks, SubsequenceKernel
from millrace.operators.keyed import top_per_group
from millrace.session import get_shuffle_parallelism
from millrace.storage.scratch import materialize, materialize_with_metrics

# Longer sentences and words are split to bound the size of each training example.
_MAX_SENTENCE_WORDS = 32
_MAX_WORD_LENGTH = 40
_WORD_CACHE_SIZE = 500_000
# Sigmoid slope: a margin of +1 (toxic) scores 0.98 and a margin of -1 (clean) scores 0.02.
_SCORE_SLOPE = 4.0
_CANDIDATES_PER_TEXT = 4
# Minimum odds. With no clean occurrences, a text's top candidate word must appear in two toxic texts, others in three.
_FIRST_ODDS, _FURTHER_ODDS = 1.0, 1.5

Sentence = Sequence[str]


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    At most ``texts`` labelled texts are sampled per class, and all of their sentences are processed on executors.
    The driver collects ``sentences`` clean sentences initially and in each of the ``mining_passes``, up to four
    sentences from each of that many toxic texts, and one margin per sampled text.
    """

    texts: int = 10_000
    sentences: int = 2_000
    mining_passes: int = 2
    landmarks: int = 256
    penalty: float = 0.5
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass
class ToxicityModel:
    """A trained SVM. A sentence's margin is ``bias`` plus its distinct words' similarities times ``coefficients``."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    @classmethod
    def from_json(cls, json_str: str) -> ToxicityModel:
        payload = json.loads(json_str)
        landmarks = Landmarks(
            payload["landmarks"], SubsequenceKernel(**payload["kernel"])
        )
        return cls(landmarks, np.array(payload["coefficients"]), payload["bias"])

    def to_json(self) -> str:
        """Serialize the model so that later batches can be scored without labels."""
        landmarks = {
            "kernel": asdict(self.landmarks.kernel),
            "landmarks": self.landmarks.words,
        }
        return json.dumps(
            {**landmarks, "coefficients": self.coefficients.tolist(), "bias": self.bias}
        )

    def score(self, text_col: str = "text") -> Column:
        """Return a toxicity score from 0 to 1, which is at least 0.5 if any sentence is classified as toxic.

        A null, empty or wordless text scores 0. The score depends only on the text.
        """
        return map_chunks(_normalize_text(text_col), self._score_batch, "double")

    def margin(self, words: Column) -> Column:
        """Return the SVM margin of a sentence given as an array of words."""
        return map_chunks(
            words, lambda sentences: pa.array(self._margins(sentences)), "double"
        )

    def weigh(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's contribution to a sentence's margin, caching the results."""
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        uncached = [word for word in words if word not in self._known]
        self._known.update(
            zip(uncached, self.landmarks.expand(uncached, self.coefficients).tolist())
        )
        return np.fromiter(map(self._known.__getitem__, words), np.float64, len(words))

    def _margins(self, sentences: pa.Array) -> np.ndarray:
        words = pc.list_flatten(sentences).dictionary_encode()
        weights = self.weigh(words.dictionary.to_pylist())
        pairs = np.sort(
            pc.list_parent_indices(sentences).to_numpy() << 32
            | words.indices.to_numpy()
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return self.bias + np.bincount(
            pairs >> 32, weights[pairs & 0xFFFFFFFF], minlength=len(sentences)
        )

    def _score_batch(self, texts: pa.Array) -> pa.Array:
        sentences = _split_sentences(texts)
        max_margins = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_margins,
            pc.list_parent_indices(sentences).to_numpy(),
            self._margins(sentences.values),
        )
        return pa.array((1 + np.tanh(_SCORE_SLOPE * max_margins.round(9) / 2)) / 2)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the documents that ``labels_df`` (``key_col``, ``label``) marks as toxic (1) or clean (0).

    A labelled text may contain one or more sentences. All sentences of a clean text are treated as clean. In a toxic
    text, only sentences with the most discriminative words are labelled toxic. The most frequent of these words are
    the initial landmarks, and recurring ones are augmented with single-letter insertions. Each hard negative mining
    pass then adds the highest-scoring clean sentences, and their highest-weighted words as landmarks. Finally, the
    bias is adjusted if that reduces the number of misclassified texts.

    Other label values, null ids and labels without a document are ignored. Conflicting labels resolve to toxic, and
    texts are deduplicated. With no toxic examples, the model classifies everything as clean.
    """
    sentences_df = _sample_labelled_sentences(
        docs_df, labels_df, key_col, text_col, training.texts
    )
    toxic_examples = _select_toxic_examples(sentences_df, training.sentences)
    if not toxic_examples:
        return ToxicityModel(Landmarks([], training.kernel), np.zeros(0), -1.0)
    word_counts = Counter(word for word, _ in toxic_examples)
    landmark_words = _most_common_words(word_counts, training.landmarks * 3 // 4)
    toxic = [sentence for _, sentence in toxic_examples]
    toxic += [
        [variant]
        for word in landmark_words
        if word_counts[word] > 1
        for variant in _obfuscated_variants(word)
    ]

    clean_df = sentences_df.where("label = 0").select("words")
    clean = [
        row.words
        for row in bounded_sample(
            clean_df, ["words"], clean_df.count(), training.sentences
        ).collect()
    ]
    model = _fit_svm(
        Landmarks(landmark_words, training.kernel), toxic, clean, training.penalty
    )
    for passes_left in range(training.mining_passes, 0, -1):
        scored_df = clean_df.withColumn("margin", model.margin(F.col("words")))
        hard_negatives = [
            row.words
            for row in scored_df.orderBy(F.desc("margin"), "words")
            .limit(training.sentences)
            .collect()
        ]
        landmark_words += _most_common_words(
            _count_false_positive_words(model, hard_negatives),
            (training.landmarks - len(landmark_words)) // passes_left,
        )
        clean += hard_negatives
        model = _fit_svm(
            Landmarks(landmark_words, training.kernel), toxic, clean, training.penalty
        )
    return replace(model, bias=model.bias - _best_threshold(model, sentences_df))


def _normalize_text(text_col: str) -> Column:
    """Lowercase the text, put each sentence on its own line, strip punctuation and join s p a c e d letters."""
    normalized = F.regexp_replace(
        F.lower(valid_utf8_text(text_col)), r"[.!?][ \t]", "\n"
    )
    normalized = F.regexp_replace(normalized, r"[^a-z\s\p{L}\p{M}\p{N}\p{Z}]++", "")
    return F.regexp_replace(normalized, r" (?=\p{L}(?!\S))(?<=(?<!\S)\p{L} )", "")


def _split_sentences(texts: pa.Array) -> pa.ListArray:
    """Split each text from :func:`_normalize_text` into sentences, and each sentence into words."""
    lines = pc.split_pattern(texts, "\n")
    tokens = pc.utf8_split_whitespace(lines.values)
    if (pc.max(pc.utf8_length(tokens.values)).as_py() or 0) > _MAX_WORD_LENGTH:
        chunked_lines = pc.replace_substring_regex(
            lines.values, rf"([^\s\p{{Z}}]{{{_MAX_WORD_LENGTH}}})", r"\1 "
        )
        tokens = pc.utf8_split_whitespace(chunked_lines)
    non_empty = pc.not_equal(tokens.values, "")
    words_per_line = np.bincount(
        pc.list_parent_indices(tokens).filter(non_empty).to_numpy(),
        minlength=len(tokens),
    )
    num_chunks = -(-words_per_line // _MAX_SENTENCE_WORDS)
    remaining_words = np.repeat(
        words_per_line, num_chunks
    ) - _MAX_SENTENCE_WORDS * concat_ranges(np.zeros_like(num_chunks), num_chunks)
    sentences = to_lists(
        tokens.values.filter(non_empty),
        np.minimum(remaining_words, _MAX_SENTENCE_WORDS),
    )
    text_indices = np.repeat(pc.list_parent_indices(lines).to_numpy(), num_chunks)
    return to_lists(sentences, np.bincount(text_indices, minlength=len(texts)))


def _sample_labelled_sentences(
    docs_df: DataFrame, labels_df: DataFrame, key_col: str, text_col: str, limit: int
) -> DataFrame:
    """Sample labelled texts and return one row per sentence: ``example`` (text hash), ``label`` and ``words``."""
    texts_df = docs_df.select(F.col(key_col).alias("id"), F.col(text_col).alias("text"))
    valid_labels_df = labels_df.select(
        F.col(key_col).alias("id"), F.col("label").cast("int")
    ).where("label IN (0, 1)")
    matched_df, counts = materialize_with_metrics(
        valid_labels_df.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts_df, "id", "left_semi"),
        clean=F.count_if(F.col("label") == 0),
        toxic=F.count_if(F.col("label") == 1),
    )
    clean_df = bounded_sample(
        matched_df.where("label = 0"), ["id"], counts["clean"], limit
    )
    toxic_df = bounded_sample(
        matched_df.where("label = 1"), ["id"], counts["toxic"], limit
    )
    # Broadcast the sampled ids (at most 2 * limit) to avoid shuffling the other texts.
    sampled_df = texts_df.join(F.broadcast(clean_df.union(toxic_df)), "id")
    deduplicated_df = sampled_df.groupBy("text").agg(F.max("label").alias("label"))
    repartitioned_df = deduplicated_df.withColumn(
        "example", F.xxhash64("text")
    ).repartition(get_shuffle_parallelism(docs_df.sparkSession), "example")
    tokenized = map_chunks(
        _normalize_text("text"), _split_sentences, "array<array<string>>"
    )
    # With a plain explode, Catalyst infers a filter and pushes it down, which would tokenize every document.
    sentences_df = materialize(
        repartitioned_df.select(
            "example", "label", F.explode_outer(tokenized).alias("words")
        )
    )
    return sentences_df.where("words IS NOT NULL")


def _find_candidate_words(sentences_df: DataFrame, limit: int) -> DataFrame:
    """For up to ``limit`` toxic texts, return the words with the highest toxicity ``odds``, each with a sentence."""
    tokens_df = sentences_df.withColumn("word", F.explode("words"))
    toxic_count = F.count_if(F.col("label") == 1)
    clean_count = F.count_if(F.col("label") == 0)
    odds_df = (
        tokens_df.select("word", "example", "label")
        .distinct()
        .groupBy("word")
        .agg((toxic_count / (clean_count + 2)).alias("odds"))
    )
    toxic_ids_df = (
        sentences_df.where("label = 1")
        .select("example")
        .distinct()
        .orderBy("example")
        .limit(limit)
    )
    toxic_tokens_df = sentences_df.join(
        F.broadcast(toxic_ids_df), "example"
    ).withColumn("word", F.explode(F.array_distinct("words")))
    scored_df = (
        toxic_tokens_df.select("example", "word")
        .distinct()
        .join(odds_df.where("odds > 0"), "word")
    )
    top_words_df = top_per_group(
        scored_df, ["example"], [F.desc("odds"), F.col("word")], _CANDIDATES_PER_TEXT
    )
    candidates_df = toxic_tokens_df.join(F.broadcast(top_words_df), ["example", "word"])
    return candidates_df.groupBy("example", "rank_no", "word", "odds").agg(
        F.min("words").alias("words")
    )


def _select_toxic_examples(
    sentences_df: DataFrame, limit: int
) -> list[tuple[str, Sentence]]:
    """Return (word, sentence) pairs for the high-confidence candidate words.

    Using only each text's top word would miss insults that always co-occur with a more frequent one. A lower-ranked
    candidate must be nearly as discriminative and co-occur with several different top words, which excludes
    incidental words shared by near-duplicate texts.
    """
    candidates = sorted(_find_candidate_words(sentences_df, limit).collect())
    top_by_example = {row.example: row for row in candidates if row.rank_no == 1}
    strong_candidates = [
        row for row in candidates if 2 * row.odds >= top_by_example[row.example].odds
    ]
    cooccurrences = defaultdict(set)
    for row in strong_candidates:
        cooccurrences[row.word].add(top_by_example[row.example].word)

    def is_high_confidence(row: Row) -> bool:
        if row.rank_no == 1:
            return row.odds >= _FIRST_ODDS
        return row.odds >= _FURTHER_ODDS and len(cooccurrences[row.word]) > 1

    return [
        (row.word, row.words)
        for row in list(filter(is_high_confidence, strong_candidates))
        or top_by_example.values()
    ]


def _best_threshold(model: ToxicityModel, sentences_df: DataFrame) -> float:
    """Return the margin threshold that misclassifies the fewest sampled texts, breaking ties towards 0."""
    scored_df = sentences_df.withColumn("margin", model.margin(F.col("words")))
    text_margins = (
        scored_df.groupBy("example", "label")
        .agg(F.max("margin").alias("margin"))
        .toArrow()
    )
    margins = text_margins["margin"].to_numpy()
    labels = text_margins["label"].to_numpy()
    return float(
        min(
            np.linspace(-0.5, 0.9, 29),
            key=lambda threshold: (
                ((margins >= threshold) != labels).sum(),
                abs(threshold),
            ),
        )
    )


def _count_false_positive_words(
    model: ToxicityModel, clean: Sequence[Sentence]
) -> Counter[str]:
    """Count how often each word is the highest-weighted non-landmark word in a ``clean`` sentence."""
    non_landmarks = sorted(
        set(chain.from_iterable(clean)).difference(model.landmarks.words)
    )
    weights = dict(zip(non_landmarks, model.weigh(non_landmarks)))
    filtered_sentences = (
        [word for word in sentence if word in weights] for sentence in clean
    )
    return Counter(max(words, key=weights.get) for words in filtered_sentences if words)


def _obfuscated_variants(word: str) -> Iterator[str]:
    """Yield the word, then two variants per interior position: a doubled letter and a random inserted letter."""
    yield word
    rng = Random(word)
    for position in range(1, len(word)):
        for letter in (word[position - 1], rng.choice(ascii_lowercase)):
            yield word[:position] + letter + word[position:]


def _most_common_words(word_counts: Counter[str], limit: int) -> list[str]:
    return [word for word, _ in word_counts.most_common(limit)]


def _fit_svm(
    landmarks: Landmarks,
    toxic: Sequence[Sentence],
    clean: Sequence[Sentence],
    penalty: float,
) -> ToxicityModel:
    """Fit the SVM in the landmark feature space. The empty sentence is always included as a clean example."""
    whitening = landmarks.whitening()
    labels = {frozenset(sentence): -1.0 for sentence in [[], *clean]} | {
        frozenset(sentence): 1.0 for sentence in toxic
    }
    features = np.ones((len(labels), whitening.shape[1] + 1))
    for batch in batched(enumerate(map(sorted, labels)), 256):
        word_features = (
            landmarks.similarities([word for _, sentence in batch for word in sentence])
            @ whitening
        )
        end_offsets = np.cumsum([len(sentence) for _, sentence in batch])
        for (row, sentence), end in zip(batch, end_offsets):
            features[row, :-1] = word_features[end - len(sentence) : end].sum(axis=0)
    weights = _minimise_squared_hinge(
        features, np.array(list(labels.values())), penalty
    )
    return ToxicityModel(landmarks, whitening @ weights[:-1], float(weights[-1]))


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve for the linear SVM weights with Newton's method on the primal problem (Keerthi and DeCoste, 2005)."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + penalty
            * np.square(np.maximum(1 - labels * (features @ weights), 0)).sum()
        )

    weights = np.zeros(features.shape[1])
    while True:
        in_margin = labels * (features @ weights) < 1
        support = features[in_margin]
        step = (
            np.linalg.solve(
                support.T @ support + np.eye(len(weights)) / penalty,
                labels[in_margin] @ support,
            )
            - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(next_weights) >= objective(weights) * (1 - 1e-6):
            return weights
        weights = next_weights
