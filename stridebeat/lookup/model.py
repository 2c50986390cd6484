"""Specs for the three lookup tables, each designed for one access pattern."""

from stridebeat.schemas import BIGINT, FLOAT, INT, TEXT, columns
from stridebeat.sinks.keyed import KeyedTableSpec

# Look up the song played at a given position in a session.
SONGS_BY_SESSION = KeyedTableSpec(
    "songs_by_session_id",
    columns(
        sessionid=BIGINT, iteminsession=INT, artist=TEXT, song_title=TEXT, length=FLOAT
    ),
    partition_key=("sessionid",),
    clustering=("iteminsession",),
)

# Look up the songs in a user's session, in play order.
SONGS_BY_USER = KeyedTableSpec(
    "songs_by_user_id",
    columns(
        userid=BIGINT,
        sessionid=BIGINT,
        iteminsession=INT,
        artist=TEXT,
        song_title=TEXT,
        first_name=TEXT,
        last_name=TEXT,
    ),
    partition_key=("userid", "sessionid"),
    clustering=("iteminsession",),
)

# Look up the users who played a given song title.
SONGS_BY_TITLE = KeyedTableSpec(
    "songs_by_song_title",
    columns(song_title=TEXT, userid=BIGINT, first_name=TEXT, last_name=TEXT),
    partition_key=("song_title",),
    clustering=("userid",),
)

LOOKUP_TABLES = {
    spec.name: spec for spec in (SONGS_BY_SESSION, SONGS_BY_USER, SONGS_BY_TITLE)
}
