CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{3})?Z')
          AND NOT starts_with(time_text, '0000')
     THEN try_cast(time_text AS TIMESTAMPTZ) END
