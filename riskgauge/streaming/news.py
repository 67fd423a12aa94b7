"""Incremental jobs that update the headline and sentiment tables as news arrives."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.columns import DAILY_SENTIMENT_COLUMNS
from riskgauge.models.tone import ToneModel, score_headlines
from riskgauge.operators import responses, sentiment
from riskgauge.operators.headlines import filter_usable_headlines
from riskgauge.operators.rows import max_row_per_key
from riskgauge.runtime import run_concurrently, temporary_table
from riskgauge.sources.partitioned import PartitionSpec
from riskgauge.streaming.base import IncrementalJob

HEADLINE_SCHEMA = (
    "headline string, response_id bigint, article_no int, news_date date, source_name string,"
    " sector_tag string, query_rank int, sightings bigint"
)
SCORED_TEXT_SCHEMA = (
    "headline string, news_date date, landed_at timestamp_ntz, query_rank int, headline_id bigint,"
    " sentiment_score double"
)
RUN_SCHEMA = (
    "run_id bigint, fetched_at timestamp_ntz, weighted bigint,"
    f" days array<struct<{sentiment.DAILY_SCHEMA}>>"
)

# Among duplicates of a headline, the first in this sort order determines its date.
ARRIVAL_ORDER = ("landed_at", "query_rank", "headline_id")


class _ResponseStream(IncrementalJob):
    """Base job that parses and stores responses, recording failures in a separate table."""

    source = "news_responses"

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        layout = PartitionSpec.suiting(spark, hashed="run_id")
        self.responses = self._table("responses", responses.PARSED_SCHEMA, layout)
        self.failed = self._keyed(
            "failed_responses", responses.FAILED_SCHEMA, ["response_id"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_table(
            responses.parse_responses(batch), "responses"
        ) as parsed_df:
            run_concurrently(
                self.spark,
                lambda: self.failed.upsert(
                    responses.failed_responses(parsed_df), batch_id
                ),
                lambda: self._absorb(parsed_df, batch_id),
            )
            # Append last, so that a batch retried after a failure is still treated as new.
            self.responses.append(parsed_df, batch_id)

    @abstractmethod
    def _absorb(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Update the result with a batch of parsed responses that have not been stored yet."""


class HeadlineStream(_ResponseStream):
    """Maintains one row per distinct headline: its top-ranked record and its occurrence count."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.headlines = self._keyed(
            "headlines",
            HEADLINE_SCHEMA,
            ["headline"],
            layout=PartitionSpec.suiting(spark, hashed="headline"),
            # Bitwise NOT reverses integer order, so the first occurrence has the highest precedence.
            precedence=[F.bitwise_not(name) for name in responses.DEDUP_ORDER],
            summed=["sightings"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The sightings column is summed, so drop redelivered responses to avoid double counting.
        processed_ids = self.responses.lookup(
            batch.select("run_id", "response_id")
        ).select("response_id")
        super().apply(batch.join(processed_ids, "response_id", "left_anti"), batch_id)

    def result(self) -> DataFrame:
        return self.headlines.read().drop("query_rank")

    def _absorb(self, parsed_df: DataFrame, batch_id: int) -> None:
        articles = responses.flatten_articles(parsed_df).drop("run_id")
        self.headlines.upsert(
            responses.deduplicate_articles(articles, sightings=F.count("*")), batch_id
        )


class SentimentHistory(_ResponseStream):
    """Accumulates daily sentiment across overlapping news runs, using the latest run for each date.

    Daily aggregates are stored per run, so runs may arrive out of order or span several batches.
    Geopolitical headlines are weighted if ``queries`` provides the categories.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        model: ToneModel,
        queries: DataFrame | None = None,
    ):
        super().__init__(spark, state_dir)
        self.model, self.queries = model, queries
        self.runs = self._keyed("sentiment_history", RUN_SCHEMA, ["run_id"])

    def result(self) -> DataFrame:
        daily_df = self.runs.read().select("run_id", "fetched_at", F.inline("days"))
        latest_df = max_row_per_key(
            daily_df, ["news_date"], ["fetched_at", "run_id"], run_count=F.count("*")
        )
        return latest_df.select(
            "news_date", "run_id", *DAILY_SENTIMENT_COLUMNS, "run_count"
        )

    def _absorb(self, parsed_df: DataFrame, batch_id: int) -> None:
        run_responses = self.responses.lookup(parsed_df.select("run_id")).unionByName(
            parsed_df
        )
        run_end_times = run_responses.groupBy("run_id").agg(
            F.max("fetched_at").alias("fetched_at")
        )
        self.runs.upsert(
            run_end_times.join(self._daily_figures(run_responses), "run_id", "left"),
            batch_id,
        )

    def _daily_figures(self, parsed_df: DataFrame) -> DataFrame:
        """Return each run's array of daily aggregates and its count of weighted headlines."""
        deduped_df = responses.deduplicate_articles(
            responses.flatten_articles(parsed_df), within=["run_id"]
        )
        headlines_df = deduped_df.select(
            "headline", "run_id", "news_date", "sector_tag"
        )
        scored_df = score_headlines(headlines_df, self.model)
        is_weighted = F.lit(False)
        if self.queries is not None:
            scored_df = sentiment.apply_geopolitical_weight(
                sentiment.add_query_category(scored_df, self.queries)
            )
            is_weighted = scored_df.category == sentiment.GEOPOLITICAL
        return (
            sentiment.daily_sentiment(
                scored_df, within=["run_id"], weighted=F.count_if(is_weighted)
            )
            .groupBy("run_id")
            .agg(
                F.sum("weighted").alias("weighted"),
                F.collect_list(F.struct("news_date", *DAILY_SENTIMENT_COLUMNS)).alias(
                    "days"
                ),
            )
        )


class DailySentimentStream(IncrementalJob):
    """Maintains daily sentiment, counting each headline once, on the date of its first record."""

    source = "headlines"

    def __init__(self, spark: SparkSession, state_dir: str, model: ToneModel):
        super().__init__(spark, state_dir)
        self.model = model
        layout = PartitionSpec.suiting(spark, "news_date", "headline")
        self.texts = self._table("scored_texts", SCORED_TEXT_SCHEMA, layout)
        self.days = self._table("daily_sentiment", sentiment.DAILY_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_table(self._first_copies(batch), "texts") as earliest_df:
            superseded_keys = earliest_df.select(
                "headline", earliest_df.held_date.alias("news_date")
            ).dropna()
            affected_dates = earliest_df.select("news_date").union(
                superseded_keys.select("news_date")
            )
            retained_df = self.texts.lookup(affected_dates).join(
                superseded_keys, superseded_keys.columns, "left_anti"
            )
            daily_df = sentiment.daily_sentiment(
                retained_df.unionByName(earliest_df.drop("held_date"))
            )
            self.days.replace(affected_dates, daily_df, batch_id)
            # Write this last, so that a batch retried after a failure updates the same dates.
            self.texts.replace(superseded_keys, earliest_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()

    def _first_copies(self, batch: DataFrame) -> DataFrame:
        """Score the batch's earliest record per headline, if it is new or precedes the stored one.

        ``held_date`` is the date of the stored record that it supersedes, if any.
        """
        record = F.struct(*ARRIVAL_ORDER, "news_date")
        incoming_df = filter_usable_headlines(batch).select(
            "headline", record.alias("new")
        )
        existing_df = self.texts.lookup(incoming_df.select("headline")).select(
            "headline", record.alias("held")
        )
        earliest_df = (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy("headline")
            .agg(F.min("new").alias("new"), F.min("held").alias("held"))
            .filter(F.isnull("held") | (F.col("new") < F.col("held")))
            .select("headline", "new.*", F.col("held.news_date").alias("held_date"))
        )
        return score_headlines(earliest_df, self.model).select(
            *earliest_df.columns, "sentiment_score"
        )
