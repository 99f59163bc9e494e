-- The labels, in the order that settles ties.
SELECT * FROM (VALUES ('price', 1), ('portion', 2), ('taste', 3), ('service', 4)) AS listed(label, label_order)
