-- needs: wide_places
-- Wide table with the composite rank score.
SELECT *, heat_score * 0.4 + comment_score * 10 * 0.3 + ln(comment_count + 1) * 0.2
          + CASE WHEN price = 0 THEN 0.1 ELSE 0 END AS rank_score
FROM wide_places
