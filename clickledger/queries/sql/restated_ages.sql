-- The ages, in days, of the dates that a weekly run restates.
SELECT age FROM range(376) AS ages(age) WHERE age <= 40 OR age BETWEEN 90 AND 100 OR age >= 365
