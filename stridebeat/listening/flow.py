"""Song-to-song transitions within listening sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from stridebeat.operators.cooccurrence import Meetings, top_k_cooccurrences
from stridebeat.operators.frames import drop_nulls
from stridebeat.operators.graphs import page_rank
from stridebeat.operators.joins import spread_join
from stridebeat.operators.ranking import build_value_dictionary
from stridebeat.scratch import materialize
from stridebeat.star.transforms import filter_plays

_SONG_KEY = ["artist", "song"]
_PLAY_KEY = ["userid", "sessionid", "iteminsession", *_SONG_KEY]


def _build_song_graph(events: DataFrame) -> tuple[DataFrame, Meetings]:
    """Return the songs, with `node` IDs in artist and title order, and their transitions.

    Each song is paired with the songs at the next position in the session. Downstream stages
    shuffle only the IDs, which break ties in the same order as the names.
    """
    plays = drop_nulls(filter_plays(events), _PLAY_KEY).select(_PLAY_KEY)
    songs = build_value_dictionary(plays, _SONG_KEY, "node")
    encoded_plays = materialize(
        spread_join(plays, songs, _SONG_KEY, unique=True).drop(*_SONG_KEY).distinct()
    )

    def key_by_slot(offset: int, output_col: str) -> DataFrame:
        slot = (col("iteminsession").cast("bigint") + offset).alias("slot")
        join_key = struct("userid", "sessionid", slot)
        return encoded_plays.select(
            join_key.alias("group"), col("node").alias(output_col)
        )

    return songs, Meetings(key_by_slot(1, "item"), key_by_slot(0, "partner"))


def get_top_next_songs(events: DataFrame, k: int = 3) -> DataFrame:
    """Return each song's `k` most frequent next songs, with their share of its transitions."""
    songs, transitions = _build_song_graph(events)
    top_transitions = materialize(top_k_cooccurrences(transitions, k))
    next_songs = songs.toDF("partner", "next_artist", "next_song")
    return (
        spread_join(top_transitions, next_songs, ["partner"], unique=True)
        .join(songs.toDF("item", *_SONG_KEY), "item")
        .select(
            *_SONG_KEY,
            "position",
            "next_artist",
            "next_song",
            col("n_shared").alias("n_transitions"),
            (col("n_shared") / col("n_meetings")).alias("share"),
        )
    )


def compute_song_pagerank(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each song's PageRank in the transition graph."""
    songs, transitions = _build_song_graph(events)
    return songs.join(page_rank(songs, transitions, iterations), "node").drop("node")
