SELECT *, 2024 - year AS age FROM adverts WHERE {{plausible}}
