"""Run one job from the command line.

    python -m quarry mutual_friends hdfs:///data/social --out hdfs:///results/mf
    spark-submit quarry/__main__.py tag_genre_average_ratings s3a://bucket/movies

The folder holds the input tables as ``<name>.parquet``. The job's result table is
written under ``--out`` (or under ``spark.checkpoint.dir``) and a few rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from quarry.plans import graph, numbers, posts, ratings
from quarry.streaming import jobs as streams

JOBS = {
    "friend_lists": graph.friend_lists_job,
    "user_profiles": graph.profiles_job,
    "friend_pairs": graph.friend_pairs_job,
    "mutual_friends": graph.mutual_friends_job,
    "top_mutual_pairs": graph.top_pairs_job,
    "top_pairs_profile_report": graph.profile_report_job,
    "friend_degrees": graph.degrees_job,
    "friend_triangles": graph.triangles_job,
    "friend_components": graph.components_job,
    "friend_communities": graph.communities_job,
    "number_lines": numbers.parsed_values,
    "mean_variance_report": numbers.mean_variance_report_job,
    "min_max_median_report": numbers.min_max_median_report_job,
    "number_moments": numbers.moments_job,
    "mean_variance_by_source": numbers.mean_variance_by_source_job,
    "mean_variance_integer": numbers.mean_variance_integer_job,
    "min_max_median_by_source": numbers.min_max_median_by_source_job,
    "number_quantiles": numbers.quantiles_job,
    "movie_average_ratings": ratings.movie_average_ratings_job,
    "lowest_rated_movies": ratings.lowest_rated_job,
    "tag_average_ratings": ratings.tag_average_job,
    "tag_genre_average_ratings": ratings.tag_genre_average_job,
    "rating_data_checks": ratings.rating_checks_job,
    "movie_rating_stats": ratings.rating_stats_job,
    "genre_average_ratings": ratings.genre_averages_job,
    "movie_rating_prediction": ratings.rating_prediction_job,
    "movie_recommendations": ratings.recommendations_job,
    "tracked_posts": posts.tracked_posts_job,
    "clean_post_text": posts.clean_text_job,
    "geocoded_posts": posts.geocoded_posts_job,
    "post_sentiment": posts.sentiment_job,
    "post_documents": posts.documents_job,
    "place_sentiment_counts": posts.place_counts_job,
    "post_lines": posts.post_lines_job,
    "post_sentiment_model": posts.sentiment_model_job,
    "post_stream_ingest": streams.ingest_job,
    "post_stream_index_export": streams.index_export_job,
    "post_line_producer": streams.line_producer_job,
    "post_line_stream_index": streams.line_index_job,
    "sentiment_counts_per_window": streams.window_counts_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description="Run one quarry job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", default=None, help="output folder (default: under spark.checkpoint.dir)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    job = JOBS[args.job]
    takes_out = "out" in inspect.signature(job).parameters
    if args.out and not takes_out:
        parser.error(f"{args.job} returns its result without writing it; drop --out")
    result = job(spark, args.folder, out=args.out) if args.out else job(spark, args.folder)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
