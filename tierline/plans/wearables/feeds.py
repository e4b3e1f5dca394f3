"""Define the four broker topics and decode their records into input feeds for the silver layer."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.quality import expect_or_drop
from tierline.plans.wearables import silver
from tierline.sources.topics import OK, decode

# The JSON payload schema of each topic.
TOPICS = {
    "profile": {
        "user_id": "bigint",
        "name": "string",
        "age": "int",
        "sex": "string",
        "city": "string",
        "state": "string",
        "user_type": "string",
    },
    "bpm": {
        "device_id": "bigint",
        "timestamp": "timestamp_ntz",
        "heart_rate": "double",
    },
    "gym": {
        "mac_address": "string",
        "gym": "string",
        "login_time": "timestamp_ntz",
        "logout_time": "timestamp_ntz",
    },
    "workout": {
        "user_id": "bigint",
        "workout_id": "bigint",
        "timestamp": "timestamp_ntz",
        "action": "string",
        "session_id": "bigint",
    },
}

_TOPIC_RULES = {
    "profile": silver.PROFILE_RULES,
    "bpm": silver.READING_RULES,
    "gym": silver.VISIT_RULES,
    "workout": silver.EVENT_RULES,
}

_TOPIC_FEEDS = {
    "profile": "profile_changes",
    "bpm": "bpm_readings",
    "gym": "gym_visits",
    "workout": "workout_events",
    None: "device_registrations",
}


class FeedBatch(NamedTuple):
    """A batch of new rows, with one DataFrame per feed."""

    bpm_readings: DataFrame
    workout_events: DataFrame
    gym_visits: DataFrame
    profile_changes: DataFrame
    device_registrations: DataFrame

    @classmethod
    def split_from(cls, feeds_df: DataFrame) -> FeedBatch:
        """Split the output of `union_feeds` into individual feeds."""

        def select_topic(topic: str, *extra_columns: str) -> DataFrame:
            return (
                feeds_df.where(F.col("topic") == topic)
                .select(*TOPICS[topic], *extra_columns)
                .drop("timestamp")
            )

        return cls(
            select_topic("bpm", "reading_time", "received_at"),
            select_topic("workout", "event_time", "received_at"),
            select_topic("gym", "received_at"),
            select_topic("profile", "changed_at", "message_id"),
            feeds_df.where("topic IS NULL").select(
                "user_id", "device_id", "mac_address", "registration_timestamp"
            ),
        )


def union_feeds(records_df: DataFrame, registrations_df: DataFrame) -> DataFrame:
    """Union the valid payloads of all topics with the registrations, which get a null `topic`.

    Streaming queries count the dropped rows. Profile messages have no event time, so they are ordered
    by broker timestamp, partition and offset.
    """
    decoded_df = decode(records_df, TOPICS).withColumns(
        dict.fromkeys(("reading_time", "event_time"), F.col("timestamp"))
        | dict.fromkeys(("received_at", "changed_at"), F.col("record_time"))
        | {"message_id": F.struct("partition_no", "offset_no")}
    )
    rules = {"decodable": f"status = '{OK}'"} | {
        name: f"status <> '{OK}' OR topic <> '{topic}' OR ({condition})"
        for topic, topic_rules in _TOPIC_RULES.items()
        for name, condition in topic_rules.items()
    }
    valid_df = expect_or_drop(decoded_df, rules).drop(
        "record_key", "record_value", "status"
    )
    return valid_df.unionByName(registrations_df, allowMissingColumns=True)


def get_feed_names(feeds_df: DataFrame) -> set[str]:
    """Return the names of the feeds present in the output of `union_feeds`."""
    return {
        _TOPIC_FEEDS[row.topic] for row in feeds_df.select("topic").distinct().collect()
    }
