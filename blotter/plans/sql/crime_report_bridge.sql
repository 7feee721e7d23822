WITH download AS (FROM incident_feed), cleansed AS ({{cleansed}})
{{newest_links}}
