"""Listening analytics, implemented as DataFrame transformations.

Artists are keyed by `artist_name` and songs by (`track_name`, `artist_name`), because ids are
missing from exported plays and one song can have many ids. String comparisons are exact; ties are
broken by name ascending, nulls last. Functions that take `by` group by listener by default; pass
`by=()` to aggregate across all listeners.
"""
