-- The runs of three or more plays.
SELECT * FROM (${play_runs}) WHERE plays >= 3
