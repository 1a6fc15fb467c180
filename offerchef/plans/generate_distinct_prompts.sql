SELECT opco, prompt, recipe, count(*) AS n_lists, min(offer_date) AS first_date
FROM recipes
GROUP BY ALL
