-- Listing or issue URLs over each number-seeded site's range.
SELECT site, CAST(n AS INTEGER) AS n,
       replace(url_template, '{n}', lpad(CAST(n AS VARCHAR), CAST(greatest(length(CAST(n AS VARCHAR)), num_pad) AS INTEGER), '0')) AS url
FROM site_rules, generate_series(num_lo, num_hi) g(n)
WHERE seed_kind = 'number'
