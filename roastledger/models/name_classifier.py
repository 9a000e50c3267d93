"""Predict product attributes from item names, so they can be imputed for undocumented SKUs.

The model is a decision list (Yarowsky, 1994). A name's unigrams and bigrams are its features
(the `clue` column). Each feature predicts its most frequent label, and a name takes the label of
its most confident feature. Training only counts votes, one per product, which allows
leave-one-out prediction: every documented SKU is predicted as if its product were unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastledger.operators.lookup import lookup_join
from roastledger.operators.sizing import repartition_for_expansion
from roastledger.sources.scratch import spool

LEARNED_ATTRIBUTES = ("origin", "roast_level", "type")


def predict_attributes(decoded_skus: DataFrame) -> DataFrame:
    """Return the known and predicted value of each attribute for each `skus.decode_skus` row."""
    labels = [
        F.when(F.col("documented"), F.col(attr)).alias(attr)
        for attr in LEARNED_ATTRIBUTES
    ]
    items = spool(decoded_skus.select("sku_row_id", "sku_index", "item_name", *labels))
    features = _explode_name_features(items)
    votes = spool(_count_votes(features))
    predictions = (
        lookup_join(features, votes, ["clue"], spread_by=["sku_row_id"])
        .groupBy("sku_row_id", *LEARNED_ATTRIBUTES)
        .agg(
            *(
                F.max(_verdict(attr)).alias(f"{attr}_verdict")
                for attr in LEARNED_ATTRIBUTES
            )
        )
    )
    attribute_structs = [
        F.struct(
            F.lit(attr).alias("attribute"),
            F.col(attr).alias("known_value"),
            F.col(f"{attr}_verdict.label").alias("predicted_value"),
            F.zeroifnull(f"{attr}_verdict.confidence").alias("confidence"),
        )
        for attr in LEARNED_ATTRIBUTES
    ]
    return predictions.select("sku_row_id", F.inline(F.array(*attribute_structs)))


def _explode_name_features(items: DataFrame) -> DataFrame:
    """Explode names into unigrams and bigrams, prepending an empty token to learn the prior."""
    casefolded = F.lower(F.upper(F.coalesce("item_name", F.lit(""))))
    words = F.array_prepend(F.regexp_extract_all(casefolded, F.lit(r"\p{L}+"), 0), "")
    bigrams = F.transform(
        "words", lambda word, i: F.concat_ws(" ", F.get("words", i - 1), word)
    )
    return (
        repartition_for_expansion(items, "sku_row_id")
        .withColumn("words", words)
        .withColumn("clue", F.explode(F.array_union("words", bigrams)))
        .drop("words", "item_name")
    )


def _count_votes(features: DataFrame) -> DataFrame:
    """Return the total votes and top two labels for each feature and attribute.

    Two are enough, because leaving out one vote can only promote the runner-up.
    """
    label_votes = F.struct("votes", "label")
    rank = F.row_number().over(
        Window.partitionBy("clue", "attribute").orderBy(label_votes.desc())
    )

    def aggregate_votes(attr: str) -> Column:
        matches_attr = F.col("attribute") == attr
        return F.struct(
            F.sum(F.when(matches_attr, F.col("votes"))).alias("votes"),
            F.max(F.when(matches_attr & (F.col("standing") == 1), label_votes)).alias(
                "leader"
            ),
            F.max(F.when(matches_attr & (F.col("standing") == 2), label_votes)).alias(
                "runner_up"
            ),
        ).alias(f"{attr}_poll")

    return (
        features.dropna(subset="origin")
        .drop("sku_row_id")
        .distinct()
        .unpivot(["clue"], list(LEARNED_ATTRIBUTES), "attribute", "label")
        .dropna(subset="label")
        .groupBy("clue", "attribute", "label")
        .agg(F.count("*").alias("votes"))
        .withColumn("standing", rank)
        .groupBy("clue")
        .agg(*map(aggregate_votes, LEARNED_ATTRIBUTES))
    )


def _verdict(attr: str) -> Column:
    """Return a feature's predicted label and `confidence`, leaving out the row's own product.

    A pseudocount of one in the denominator keeps rare features from being overconfident.
    """
    summary = F.col(f"{attr}_poll")
    known_label = F.col(attr)

    def exclude_own_vote(label_votes: Column) -> Column:
        votes = label_votes["votes"] - known_label.eqNullSafe(
            label_votes["label"]
        ).cast("int")
        return F.struct(votes.alias("votes"), label_votes["label"].alias("label"))

    winner = F.greatest(
        exclude_own_vote(summary["leader"]), exclude_own_vote(summary["runner_up"])
    )
    total_votes = summary["votes"] - known_label.isNotNull().cast("int")
    confidence = F.try_divide(winner["votes"], total_votes + 1).alias("confidence")
    return F.when(total_votes > 0, F.struct(confidence, winner["label"].alias("label")))
