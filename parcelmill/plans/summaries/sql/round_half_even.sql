SELECT abrnr, round_even(raummass * 100, 0) / 100 AS raummass FROM ${weighted_mean}
