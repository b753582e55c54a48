"""Data products derived directly from a directory of source tables, for queries that need no persisted lakehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starsift.features import behaviour
from starsift.features.build import with_execution_id
from starsift.gold import kpis, star
from starsift.operators.sieve import among
from starsift.operators.skew import HotKeys, Key
from starsift.risk.scoring import assess_features
from starsift.run import CURRENT_RUN, Run
from starsift.session import run_concurrently
from starsift.signals.evaluation import evaluate
from starsift.signals.rules import Rule, load_active_rules
from starsift.silver import entities
from starsift.silver.reviews import (
    VALIDATION_KEYS,
    filter_by_review_ids,
    parse_reviews,
    deduplicate_texts,
    texts,
    valid,
)
from starsift.sources.frames import read_table
from starsift.sources.scratch import materialize


class DerivedTables:
    """The pipeline from raw reviews to gold products, using the same transformations as the persisted layers.

    Tables are read lazily, and Spark prunes whatever the final result doesn't use. Set ``store_features``
    when requesting several products, so that the features are computed only once.
    ``table_overrides`` replace the tables of the same name in ``data_dir``.
    """

    _TEXT_SOURCE = "raw_reviews"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run: Run = CURRENT_RUN,
        store_features: bool = False,
        **table_overrides: DataFrame,
    ):
        self.spark = spark
        self.run = run
        self._data_dir = data_dir
        self._store_features = store_features
        self._tables = table_overrides

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self._data_dir, name)
        return self._tables[name]

    def businesses(self, *columns: str) -> DataFrame:
        """Return the id and the requested columns of the silver businesses."""
        return entities.businesses(self.table("raw_businesses"), columns)

    def users(self, *columns: str) -> DataFrame:
        """Return the id and the requested columns of the silver user profiles."""
        return entities.users(self.table("raw_users"), columns)

    @cached_property
    def hot(self) -> HotKeys:
        """Hot values for all validation and feature keys, detected from one sample of the raw reviews."""
        return self._probe(behaviour.FEATURE_KEYS)

    @cached_property
    def texts(self) -> DataFrame:
        """Text lookup table covering all valid reviews. Hints a sort-merge join, as it is never worth broadcasting."""
        return deduplicate_texts(self.table("raw_reviews")).hint("merge")

    @cached_property
    def reviews(self) -> DataFrame:
        """The user, business, rating and timestamp of each valid review."""
        raw_df = self.table("raw_reviews")
        return valid(
            raw_df,
            self.table("raw_businesses"),
            HotKeys.find(raw_df, VALIDATION_KEYS, "review_id"),
        )

    @cached_property
    def keyed(self) -> DataFrame:
        """The valid reviews, projected to the feature grouping columns."""
        return self._keyed(self.hot)

    def per_key(
        self,
        columns: Sequence[str],
        key: Key,
        transform: Callable[[DataFrame, HotKeys], DataFrame],
    ) -> DataFrame:
        """Compute a single feature group. Materialize the input if it has hot keys, which require multiple passes."""
        hot_keys = self._probe(
            [
                feature_key
                for feature_key in behaviour.FEATURE_KEYS
                if set(feature_key) <= set(columns)
            ]
        )
        df = self._keyed(hot_keys).select(*columns)
        return hot_keys.split(
            materialize(df) if key in hot_keys else df, key, transform
        )

    @cached_property
    def features(self) -> DataFrame:
        keyed_df, users_df, businesses_df = run_concurrently(
            self.spark,
            lambda: self.keyed,
            lambda: self.users("member_since"),
            lambda: self.businesses("stars"),
        )
        features_df = behaviour.features_without_hash(
            keyed_df, self.table(self._TEXT_SOURCE), users_df, businesses_df, self.hot
        )
        return with_execution_id(
            materialize(features_df) if self._store_features else features_df, self.run
        )

    @cached_property
    def rules(self) -> list[Rule]:
        return load_active_rules(
            self.table("signal_rules"), self.table("signal_rule_versions")
        )

    @cached_property
    def features_and_rules(self) -> tuple[DataFrame, list[Rule]]:
        """Features and rules, loaded concurrently so that the catalog read overlaps with review validation."""
        features_df, rules = run_concurrently(
            self.spark, lambda: self.features, lambda: self.rules
        )
        return features_df, rules

    @cached_property
    def evaluations(self) -> DataFrame:
        return evaluate(*self.features_and_rules, self.run)

    @cached_property
    def risk(self) -> DataFrame:
        return assess_features(*self.features_and_rules, self.run.run_id)

    @cached_property
    def review_risk(self) -> DataFrame:
        return star.review_risk(
            self.risk, self.texts, self.businesses(*star.BUSINESS_LABELS), self.hot
        )

    @cached_property
    def queue(self) -> DataFrame:
        """The investigation queue. Few reviews are flagged, so only their texts are ranked and joined."""
        flagged_df = materialize(self.risk.filter("requires_investigation"))
        flagged_texts_df = texts(
            filter_by_review_ids(self.table("raw_reviews"), flagged_df)
        )
        businesses_df = self.businesses(*star.BUSINESS_LABELS)
        return star.investigation_queue(
            star.review_risk(flagged_df, flagged_texts_df, businesses_df, self.hot)
        )

    @cached_property
    def daily_figures(self) -> DataFrame:
        return kpis.by_day(self.risk)

    @cached_property
    def business_figures(self) -> DataFrame:
        return kpis.by_business(self.risk, self.businesses(*star.BUSINESS_LABELS))

    @cached_property
    def rule_figures(self) -> DataFrame:
        return kpis.by_rule(self.evaluations, self.rule_versions)

    @cached_property
    def rule_versions(self) -> DataFrame:
        return star.dim_rule(
            self.table("signal_rules"), self.table("signal_rule_versions")
        )

    def _probe(self, keys: Sequence[Key]) -> HotKeys:
        """Detect hot values for the validation keys and ``keys``. Review text is read only if a key depends on it."""

        def add_key_columns(sample_df: DataFrame) -> DataFrame:
            return behaviour.keyed(
                parse_reviews(sample_df).select("*", *behaviour.wording())
            )

        return HotKeys.find(
            self.table("raw_reviews"),
            (*VALIDATION_KEYS, *keys),
            "review_id",
            add_key_columns,
        )

    def _keyed(self, hot_keys: HotKeys) -> DataFrame:
        raw_df = self.table("raw_reviews")
        businesses_df = self.table("raw_businesses")
        return behaviour.keyed(
            valid(raw_df, businesses_df, hot_keys, *behaviour.wording())
        )


class DerivedTablesFromSilver(DerivedTables):
    """A variant that reads a persisted ``silver_review`` table to avoid validating reviews twice."""

    _TEXT_SOURCE = "silver_review"

    @cached_property
    def texts(self) -> DataFrame:
        return (
            self.table("silver_review").select("review_id", "review_text").hint("merge")
        )

    @cached_property
    def queue(self) -> DataFrame:
        flagged_df = self.risk.filter("requires_investigation")
        businesses_df = self.businesses(*star.BUSINESS_LABELS)
        flagged_texts_df = among(
            self.table("silver_review"), flagged_df, "review_id"
        ).hint("merge")
        return star.investigation_queue(
            star.review_risk(flagged_df, flagged_texts_df, businesses_df, self.hot)
        )

    def _keyed(self, hot_keys: HotKeys) -> DataFrame:
        return behaviour.keyed(
            self.table("silver_review").select("*", *behaviour.wording())
        )
