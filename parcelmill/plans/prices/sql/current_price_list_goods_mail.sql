WITH conditions AS ${goods_mail_conditions}
SELECT * FROM ${calculation_prices}
