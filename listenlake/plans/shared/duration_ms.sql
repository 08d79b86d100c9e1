CASE WHEN isfinite(duration_s) THEN duration_s::VARCHAR::DECIMAL(30, 3) * 1000 END
