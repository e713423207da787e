"""A sentiment model over padded sequences of word ids, scored with a join and an aggregation.

The embedding table stays a DataFrame, so it does not have to fit on one machine. Only the small output-layer
weights are inlined in the query plan.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    count_if,
    exp,
    from_json,
    get,
    greatest,
    lit,
    posexplode,
    raise_error,
    size,
    transform,
    when,
    zip_with,
)

from tickmood import schemas
from tickmood.functions.labels import LABELS, argmax_class, decode_label
from tickmood.operators.lookup import lookup
from tickmood.operators.text import SEQUENCE_LENGTH
from tickmood.sources import files

# (weights, biases), with one row of input weights and one bias per output unit.
DenseLayer = tuple[Sequence[Sequence[float]], Sequence[float]]


@dataclass(frozen=True)
class WordVectorModel:
    """Classifier that applies weighted mean pooling to word embeddings, each a ``vector`` of ``width`` values.

    The 1-based position ``p`` has weight ``place_weights[p % len(place_weights)]``. The pooled vector then passes
    through any dense ``layers``, with ReLU between them, and a softmax.
    """

    word_index: DataFrame
    vectors: DataFrame
    width: int = len(LABELS)
    place_weights: Sequence[float] = (1.0,)
    layers: Sequence[DenseLayer] = ()
    length: int = SEQUENCE_LENGTH

    def __post_init__(self) -> None:
        widths = [self.width, *(len(biases) for _, biases in self.layers)]
        for (weights, biases), n_inputs in zip(self.layers, widths):
            if [len(row) for row in weights] != [n_inputs] * len(biases):
                raise ValueError(
                    f"a layer of {len(biases)} outputs needs as many rows of {n_inputs} weights"
                )
        if widths[-1] != len(LABELS):
            raise ValueError(
                f"the model ends in {widths[-1]} values, not in one for each of {len(LABELS)} classes"
            )
        if min(self.place_weights, default=0) <= 0:
            raise ValueError("every place must weigh more than 0")

    @classmethod
    def of_lexicon(
        cls, word_index: DataFrame, lexicon: DataFrame, pos_weights: Sequence[float]
    ) -> WordVectorModel:
        """Build a model that uses each word's class weights in a lexicon as its embedding."""
        vector = array(*(col(f"w_{name.lower()}").cast("double") for name in LABELS))
        vectors = word_index.join(lexicon, "word").select(
            "word_id", vector.alias("vector")
        )
        return cls(word_index, vectors, place_weights=pos_weights)

    def score(self, sequences: DataFrame, id_col: str) -> DataFrame:
        """Return ``id_col``, ``n_words``, ``pooled``, ``scores`` and ``raw_sentiment`` for each padded ``sequence``.

        Id 0 is padding. Ids without an embedding and sequences without words get a zero vector. Ties go to the
        first class. A sequence whose length differs from the model's raises an error, as its positions would be wrong.
        """
        pooled = self._pooled(sequences, id_col).withColumn("signal", col("pooled"))
        for depth, layer in enumerate(self.layers, 1):
            pooled = pooled.withColumn(
                "signal", _dense("signal", layer, rectify=depth < len(self.layers))
            )
        logits = [col("signal")[label] for label in range(len(LABELS))]
        exp_logits = [exp(logit - array_max("signal")) for logit in logits]
        scores = array(
            *(
                exp_logit / sum(exp_logits[1:], exp_logits[0])
                for exp_logit in exp_logits
            )
        )
        label = decode_label(argmax_class(logits))
        return pooled.select(
            id_col,
            "n_words",
            "pooled",
            scores.alias("scores"),
            label.alias("raw_sentiment"),
        )

    def _pooled(self, sequences: DataFrame, id_col: str) -> DataFrame:
        """Pool each sequence's embeddings. With partial aggregation, only one narrow row per sequence is shuffled."""
        length_error = raise_error(f"the model reads sequences of {self.length} ids")
        ids = when(size("sequence") == self.length, col("sequence")).otherwise(
            length_error
        )
        is_word = col("word_id") != 0
        padded = sequences.select(id_col, posexplode(ids).alias("pos", "word_id"))
        # Always keep the first position, so that an all-padding sequence still produces a row.
        tokens = padded.where(is_word | (col("pos") == 0))
        pos_weights = _literal(list(self.place_weights), "array<double>")
        weight = when(
            is_word, get(pos_weights, (col("pos") + 1) % len(self.place_weights))
        )
        means = (
            F.sum(weight * col("vector")[dim]) / F.sum(weight)
            for dim in range(self.width)
        )
        return (
            lookup(tokens, self.vectors, ["word_id"])
            .groupBy(id_col)
            .agg(
                count_if(is_word).cast("int").alias("n_words"),
                array(*(coalesce(mean, lit(0.0)) for mean in means)).alias("pooled"),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``word_index`` and ``vectors`` as Parquet, and the other fields as ``model.json``, to a new folder."""

        def write_artifacts(folder: str) -> None:
            self.word_index.write.parquet(f"{folder}/word_index")
            self.vectors.write.parquet(f"{folder}/vectors")
            settings = {
                name: getattr(self, name)
                for name in ("width", "place_weights", "layers", "length")
            }
            files.write_json(spark, f"{folder}/model.json", settings)

        files.publish_folder(spark, path, write_artifacts)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, word_index_path: str | None = None
    ) -> WordVectorModel:
        """Load a saved model, whose word index may be stored elsewhere. Missing files raise ``FileNotFoundError``."""
        artifacts = {
            "settings": f"{path}/model.json",
            "word vectors": f"{path}/vectors",
            "word index": word_index_path or f"{path}/word_index",
        }
        for name, location in artifacts.items():
            if not files.exists(spark, location):
                raise FileNotFoundError(
                    f"the sequence model has no {name} at {location}"
                )
        return cls(
            spark.read.schema(schemas.WORD_INDEX_SCHEMA)
            .parquet(artifacts["word index"])
            .select("word", "word_id"),
            spark.read.schema(schemas.WORD_VECTORS_SCHEMA).parquet(
                artifacts["word vectors"]
            ),
            **files.read_json(spark, artifacts["settings"]),
        )


def _literal(values: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(values)), data_type)


def _dense(inputs: str, layer: DenseLayer, rectify: bool) -> Column:
    def compute_activation(unit: Column) -> Column:
        total = aggregate(
            zip_with(unit["weights"], inputs, lambda w, x: w * x),
            unit["bias"],
            lambda a, b: a + b,
        )
        return greatest(total, lit(0.0)) if rectify else total

    units = [{"weights": list(weights), "bias": bias} for weights, bias in zip(*layer)]
    return transform(
        _literal(units, "array<struct<weights: array<double>, bias: double>>"),
        compute_activation,
    )
