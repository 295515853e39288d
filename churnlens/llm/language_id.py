"""Language identification with string kernels.

Two texts are as similar as the character n-grams (lengths 1 to 4 blended)
that both contain, divided by the root of the product of their numbers of
n-grams.  A Nystroem map over landmark texts makes this kernel linear; ridge
regression learns one language against the rest.  Texts are scored in batches:
presence flags times landmarks times weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.ngrams import packed, presence, sampled_texts, unpacked

# Labelled texts learned from per language and in all, and landmarks among them.
TEXTS_PER_LANGUAGE = 300
MOST_TEXTS = 4_000
LANDMARKS = 160
RIDGE = 1e-2
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def _kernel(flags: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams over the root of both sizes; ``landmarks`` are already divided by theirs."""
    x = flags.astype(np.float32)
    return x @ landmarks.T / np.sqrt(np.maximum(x.sum(1), 1))[:, None]


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``; rows with a null in either are left out.

    Of each language the TEXTS_PER_LANGUAGE distinct texts with the lowest
    hashes are used, of all languages at most MOST_TEXTS, so what reaches the
    driver has a fixed bound (4 KB a text).  Languages that score alike are
    settled by their order in the alphabet.
    """
    sample = (sampled_texts(labelled, TEXTS_PER_LANGUAGE, MOST_TEXTS, "lang")
              .mapInArrow(packed, "lang string, flags binary").toPandas())
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    sample = sample.assign(place=sample.groupby("lang").cumcount()).sort_values(["place", "lang"])
    blocks = [unpacked(sample["flags"].iloc[i:i + 256].tolist()) for i in range(0, len(sample), 256)]
    landmarks = np.concatenate(blocks[:1] if len(sample) <= 256 else blocks)[:LANDMARKS].astype(np.float32)
    landmarks /= np.sqrt(np.maximum(landmarks.sum(1), 1))[:, None]
    among = np.concatenate([_kernel(b[:LANDMARKS], landmarks) for b in blocks])[:len(landmarks)].astype(float)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 1e-4)) @ vectors.T
    mapped = np.concatenate([_kernel(b, landmarks) for b in blocks]) @ root
    wanted = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages, object), 1.0, -1.0)
    inner = mapped.T @ mapped + RIDGE * len(mapped) / 100 * np.eye(len(root))
    return LanguageModel(languages, landmarks, (root @ np.linalg.solve(inner, mapped.T @ wanted)).astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).  A text that is
    null or has no letter gives ``und`` and 0, as does a model without
    languages.  Columns other than ``doc_id`` and ``text`` are never read.
    """
    def run(batches):
        for batch in batches:
            lettered, names, scores = batch.column(1).to_pylist(), [], []
            if model.languages:
                for flags in presence(batch.column(2)):
                    found = _kernel(flags, model.landmarks) @ model.weights
                    names += [model.languages[i] for i in found.argmax(1)]
                    scores += np.clip((1 + found.max(1)) / 2, 0, 1).tolist()
            known = [bool(ok and model.languages) for ok in lettered]
            yield pa.record_batch([
                batch.column(0), pa.array([names[i] if ok else UNKNOWN for i, ok in enumerate(known)], pa.string()),
                pa.array([scores[i] if ok else 0.0 for i, ok in enumerate(known)], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", lettered.alias("lettered"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")
