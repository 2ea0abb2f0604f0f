"""Named entry points for running the streaming views as services."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twinreel.config import ConfigError, StreamOptions
from twinreel.models.payloads import SCORED_SCHEMA
from twinreel.models.shelf import ModelStore
from twinreel.operators.cleaning import fill_payloads
from twinreel.schemas import MOVIES, STREAM_EVENT_SCHEMA
from twinreel.sources.topic import MessageSource
from twinreel.storage.folders import Folder
from twinreel.storage.stores import TableStore
from twinreel.storage.tables import AppendTable
from twinreel.streaming import routing, views, windows
from twinreel.streaming.archive import MessageArchive
from twinreel.streaming.events import read_events
from twinreel.streaming.lateness import AuditedMeans
from twinreel.streaming.repeats import start_deduplicating
from twinreel.streaming.runner import append_to_folder
from twinreel.streaming.waiting import DeferredEnrichment


def require_trained_models(spark: SparkSession, path: str | None) -> ModelStore:
    """Return the model store at ``path``. Raise if untrained, or views would silently fill, flag and recommend nothing."""
    if path is None:
        raise ConfigError("this view needs the folder of the models")
    model_store = ModelStore(spark, path)
    if not model_store.is_trained():
        raise FileNotFoundError(f"no trained models at {path}")
    return model_store


@dataclass(frozen=True)
class StreamingViewService:
    """Holds the inputs and output ``path`` for a streaming view. Each public method starts or resumes one view.

    Scoring and recommendations use the latest models on every trigger, and ``awaited_movies`` uses the latest catalog.
    Otherwise, the catalog, fill values and rating baselines are fixed when the view starts.
    """

    source: MessageSource
    store: TableStore
    path: str
    options: StreamOptions
    models_path: str | None = None

    def distinct_events(self) -> StreamingQuery:
        """Deduplicate the event stream."""
        return start_deduplicating(
            self._events(), self._table(STREAM_EVENT_SCHEMA), self.options
        )

    def hourly_means(self) -> StreamingQuery:
        """Emit per-movie means for each closed hourly window."""
        return self._append(
            "hourly_means", windows.movie_means_per_window, self.store.read(MOVIES)
        )

    def sessions(self) -> StreamingQuery:
        """Emit closed user sessions."""
        return self._append("sessions", windows.closed_sessions)

    def rated_watches(self) -> StreamingQuery:
        """Join ratings to the watch events that preceded them."""
        salts = Folder(self.store.spark, self.options.checkpoint).pinned(
            "rated_watches.salts", self.options.join_salts
        )
        return self._append("rated_watches", windows.ratings_with_watches, salts)

    def late_events(self) -> StreamingQuery:
        """Write per-second user and movie means, the late events excluded from them, and per-trigger counts."""
        return AuditedMeans(self.store.spark, self.path).start(
            self.source, self.options
        )

    def awaited_movies(self) -> StreamingQuery:
        """Enrich events with movie details, deferring unmatched events until their movie appears in the catalog."""
        enrichment = DeferredEnrichment(
            self.store.spark, self.path, partial(self.store.read, MOVIES)
        )
        return enrichment.start(self.source, self.options)

    def running_means(self) -> StreamingQuery:
        """Maintain running means per user."""
        return self._keep(views.RunningUserMeans)

    def continue_watching(self) -> StreamingQuery:
        """Track each user's unfinished movies."""
        return self._keep(views.ContinueWatching)

    def audience(self) -> StreamingQuery:
        """Maintain approximate distinct counts of users and movies per day."""
        return self._keep(views.DailyAudience)

    def trending(self) -> StreamingQuery:
        """Maintain the top ten movies over a sliding window."""
        return self._keep(views.TrendingCharts, self.store.read(MOVIES))

    def dead_letters(self) -> StreamingQuery:
        """Route valid events to the event table and invalid messages to the dead-letter table."""
        events = self._table(routing.GOOD_EVENT_SCHEMA, "events")
        dead_letters = self._table(routing.DEAD_LETTER_SCHEMA, "dead_letters")
        return routing.start_validating(self.source, events, dead_letters, self.options)

    def archive(self) -> StreamingQuery:
        """Archive all messages, partitioned by event date."""
        return MessageArchive(self.store.spark, self.path).start(
            self.source, self.options
        )

    def filled_events(self) -> StreamingQuery:
        """Impute missing payloads using the same logic as the batch job."""
        imputed = fill_payloads(self._events(), self._shelf().fill_values.read())
        return append_to_folder(imputed, self.path, "filled_events", self.options)

    def rating_alerts(self) -> StreamingQuery:
        """Emit an alert for each closed daily window in which a movie's ratings deviate from its baseline."""
        return self._append(
            "rating_alerts",
            windows.rating_alerts,
            self._shelf().rating_baselines.read(),
        )

    def scored_ratings(self) -> StreamingQuery:
        """Emit each rating with its predicted value."""
        return self._shelf().ratings.start_scoring(
            self._events(), self._table(SCORED_SCHEMA), self.options
        )

    def recommendations(self) -> StreamingQuery:
        """Maintain recommendations for users with a watch event since the view was first started."""
        return (
            self._shelf()
            .recommender(self.store.read(MOVIES), self.path)
            .start(self._events(), self.options)
        )

    def _events(self) -> DataFrame:
        return read_events(self.source, self.options)

    def _shelf(self) -> ModelStore:
        return require_trained_models(self.store.spark, self.models_path)

    def _table(self, schema: str, subdir: str = "") -> AppendTable:
        return AppendTable(self.store.spark, f"{self.path}/{subdir}", schema)

    def _append(
        self, name: str, transform: Callable[..., DataFrame], *inputs: object
    ) -> StreamingQuery:
        df = transform(
            self._events(), *inputs, delay_seconds=self.options.watermark_seconds
        )
        return append_to_folder(df, self.path, name, self.options)

    def _keep(
        self, view_factory: Callable[..., views.LiveView], *inputs: DataFrame
    ) -> StreamingQuery:
        return view_factory(self.store.spark, self.path, *inputs).start(
            self._events(), self.options
        )


VIEW_NAMES = tuple(
    name
    for name, member in vars(StreamingViewService).items()
    if callable(member) and not name.startswith("_")
)
