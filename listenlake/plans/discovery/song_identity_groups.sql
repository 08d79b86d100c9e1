-- Each track id with all ids that chains of shared names lead to.
WITH RECURSIVE named AS (
    SELECT DISTINCT track_id, track_name, artist_name
    FROM plays WHERE track_name <> '' AND artist_name <> ''
), links AS (
    SELECT DISTINCT a.track_id AS here, b.track_id AS there
    FROM named a JOIN named b USING (track_name, artist_name)
), tracks AS (SELECT track_id AS member, count(*) AS plays FROM plays GROUP BY ALL),
reach(track_id, member) AS (
    SELECT member, member FROM tracks
    UNION
    SELECT track_id, there FROM reach JOIN links ON member = here
)
SELECT track_id, min(member) AS group_id, count(*) AS group_tracks,
       sum(plays)::BIGINT AS group_plays
FROM reach JOIN tracks USING (member)
GROUP BY track_id
