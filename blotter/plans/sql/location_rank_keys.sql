WITH download AS (FROM incident_extract), cleansed AS ({{cleansed}})
{{ranked_locations}}
