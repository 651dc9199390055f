-- Brand code and name pairs valid on 2020-01-01.
SELECT DISTINCT brand_code, brand_name FROM brand_names WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end
