"""quarry: Spark jobs for number summaries, friend graphs, movie ratings and a social-post stream.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, joins and aggregations, so the same code runs on a laptop and on a
large cluster. Jobs that write results (``quarry.plans``) take input and output paths
as arguments; operators never create a session and never collect table data.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
