-- Normal stores flagged as stores on 2020-01-01.
WITH active AS (SELECT stockorg_sk, main_size_org_code FROM store_orgs WHERE etl_begin <= DATE '2020-01-01' AND DATE '2020-01-01' < etl_end AND status = '正常' AND org_flag = '1')
SELECT * FROM active
