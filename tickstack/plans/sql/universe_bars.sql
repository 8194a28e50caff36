-- Archive rows of index members, repeats kept.
SELECT b.* FROM bar_archive b WHERE b.ticker IN (SELECT ticker FROM universe)
