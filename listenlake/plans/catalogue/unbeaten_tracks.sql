-- Holds every track against every other, comparing fractions by cross multiplication.
WITH tracks AS (
    SELECT track_id, count(*)::HUGEINT AS listens,
           count(*) FILTER (target = 'plays') AS plays,
           count(*) FILTER (target = 'past_skips') AS skips,
           sum(least(greatest(ms_played, 0), track.duration_ms)) AS heard,
           sum(track.duration_ms) AS offered
    FROM (${listens}) JOIN (${latest_tracks}) ON track_id = asked_id
    WHERE track.duration_ms > 0 AND ms_played IS NOT NULL
    GROUP BY track_id
)
SELECT track_id, plays, skips, skips / listens AS skip_rate, heard / offered AS mean_completion
FROM tracks own
WHERE NOT EXISTS (
    FROM (SELECT [rival.plays - own.plays,
                  rival.heard * own.offered - own.heard * rival.offered,
                  own.skips * rival.listens - rival.skips * own.listens] AS leads
          FROM tracks rival)
    WHERE list_min(leads) >= 0 AND list_max(leads) > 0)
