"""The interactive analysis as a batch job.

Previews the stored tables, joins the two stored means, builds the chart
tables and writes the means back unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from atmoslake.operators import means, reports
from atmoslake.session import stored
from atmoslake.sinks.warehouse import Warehouse

PREVIEWED = ("weather_data", "air_quality_data", "avg_temperature", "avg_aqi")


@dataclass
class AnalysisResult:
    preview: DataFrame
    joined: DataFrame
    temperature_bars: DataFrame
    aqi_bars: DataFrame
    scatter_points: DataFrame


def analysis_report(warehouse: Warehouse) -> AnalysisResult:
    """Run the analysis.  The means are written back unchanged, in one step."""
    tables = dict(zip(PREVIEWED, warehouse.read_together(*PREVIEWED)))
    preview = stored(reports.table_preview(tables), "preview")
    written = warehouse.replace_all({name: tables[name] for name in ("avg_temperature", "avg_aqi")})
    avg_t, avg_a = written["avg_temperature"], written["avg_aqi"]
    joined = means.temperature_vs_aqi(avg_t, avg_a)
    return AnalysisResult(
        preview=preview,
        joined=joined,
        temperature_bars=reports.temperature_bars(avg_t),
        aqi_bars=reports.aqi_bars(avg_a),
        scatter_points=reports.scatter_points(joined),
    )
