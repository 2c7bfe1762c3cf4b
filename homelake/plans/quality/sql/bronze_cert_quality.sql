-- uses: page_field_counts
SELECT *, round_even(n_null_like / n_records * 100 * 10, 0) / 10 AS null_like_pct FROM page_field_counts
