-- Each canonical key with the keys that can fill it; the lowest priority number wins.
SELECT keys[-1] AS canonical, unnest(keys) AS source_key, generate_subscripts(keys, 1) AS priority
FROM (
    VALUES
        (['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by', 'Writer(s)']),
        (['Released', 'Release Date', 'Original release', 'Release date']),
        (['Theme music composer', 'Music by', 'Composer(s)']),
        (['Producer', 'Produced by', 'Producer(s)']),
        (['Productioncompany ', 'Productioncompanies ', 'Production company(s)']),
        (['Country of origin', 'Country']),
        (['Directed by', 'Director']),
        (['Distributed by', 'Distributor']),
        (['Edited by', 'Editor(s)']),
        (['Length', 'Running time'])
) AS rankings (keys)
