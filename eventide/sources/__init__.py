"""Feeds: declared schemas, batch readers and stream readers."""

from .schemas import (FARE_COLUMNS, FARE_SCHEMA, LINE_SCHEMA, PERSON_SCHEMA,
                      RIDE_COLUMNS, RIDE_SCHEMA, TXN_SCHEMA, WORD_SCHEMA)
from .tables import (CONTROL, FARES, LINES, PERSONS, RIDES, TXNS, WORDS, feed_stream,
                     read_control, read_fares, read_lines, read_persons,
                     read_rides, read_table, read_txns, read_words,
                     socket_lines, stream_table, table_path)

__all__ = [
    "FARE_COLUMNS", "FARE_SCHEMA", "LINE_SCHEMA", "PERSON_SCHEMA", "RIDE_COLUMNS",
    "RIDE_SCHEMA", "TXN_SCHEMA", "WORD_SCHEMA", "CONTROL", "FARES", "LINES",
    "PERSONS", "RIDES", "TXNS", "WORDS", "feed_stream", "read_control", "read_fares",
    "read_lines", "read_persons", "read_rides", "read_table", "read_txns",
    "read_words", "socket_lines", "stream_table", "table_path",
]
