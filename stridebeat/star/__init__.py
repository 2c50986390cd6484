"""Table definitions and transforms for the song-play star schema."""
