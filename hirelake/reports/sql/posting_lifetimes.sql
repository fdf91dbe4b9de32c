SELECT formatted_work_type, formatted_experience_level, {instant listed_time} AS started,
    {instant closed_time} AS closed_at, coalesce(closed_at, {instant expiry}) AS finished
FROM posting_outcomes
WHERE outcome = 'kept' AND started IS NOT NULL AND (finished IS NULL OR finished >= started)
