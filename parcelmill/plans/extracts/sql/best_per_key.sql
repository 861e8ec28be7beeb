SELECT rv_nr, ab_nr, rv_begin, rv_ende
FROM framework_contracts
QUALIFY row_number() OVER (PARTITION BY ab_nr ORDER BY rv_begin, rv_ende DESC, rv_nr) = 1
