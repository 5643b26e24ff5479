SELECT DISTINCT *, 2024 - year AS age FROM advert_updates WHERE {{plausible}}
