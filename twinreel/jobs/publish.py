"""Publish job: serialize stored events and send them to a topic."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinreel.operators.cleaning import with_finite_payload
from twinreel.operators.codec import encode_message, is_encodable
from twinreel.schemas import PUBLISHED_EVENTS
from twinreel.session import run_concurrently
from twinreel.sources.topic import Topic
from twinreel.storage.stores import TableStore


def run_publish(events: DataFrame, topic: Topic, store: TableStore) -> None:
    """Publish one UTF-8 message per event. Events that cannot be encoded go to ``published_events_rejects``."""
    messages = events.filter(is_encodable()).select(
        encode_message().cast("binary").alias("msg_value")
    )
    rejected = with_finite_payload(events.filter(~is_encodable())).withColumn(
        "reason", F.lit("comma_in_type")
    )
    store.create(PUBLISHED_EVENTS.rejects)
    write_rejects = partial(
        store.append, PUBLISHED_EVENTS.rejects, rejected, uuid.uuid4().hex
    )
    run_concurrently(store.spark, [partial(topic.publish, messages), write_rejects])
