"""DuckDB SQL stating what the two merges return."""

from meteomart.sources.sales_csv_sql import CLASSIFIED, DAILY_SALES
from meteomart.sources.weather_sql import DAILY

DATE_MERGE_SQL = f"""WITH {DAILY}, {DAILY_SALES}
SELECT s.location, s.store, s.date, d.temperature, d.precipitation, s.sales
FROM sales_daily s JOIN daily d ON s.location = d.location AND s.date = d.date"""

POSITIONAL_MERGE_SQL = f"""WITH {DAILY}, {CLASSIFIED},
w AS (SELECT location, ROW_NUMBER() OVER (PARTITION BY location ORDER BY date) AS pos,
             temperature, precipitation FROM daily),
s AS (SELECT location, store, date, sales,
             ROW_NUMBER() OVER (PARTITION BY location, store
                                ORDER BY file_time, file_name, line_no) AS pos
      FROM classified WHERE NOT blank AND reason IS NULL)
SELECT s.location, s.store, s.pos, s.date, w.temperature, w.precipitation, s.sales
FROM s JOIN w ON s.location = w.location AND s.pos = w.pos"""
