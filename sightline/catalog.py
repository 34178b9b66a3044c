"""Names of the runnable jobs, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sightline.streaming import folds
from sightline.plans import (
    accounts, anomalies, backtest, co_visits, completions, documents, features, flow, flow_model, forecast, gallery,
    hit_rate, listing, places, rankings, ratings, recommend, refresh, requests, rollups, routes, search, trips, visitors)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "poi_wide_table": places.poi_wide_table,
    "city_dashboard": places.city_dashboard,
    "province_dashboard": places.province_dashboard,
    "city_summary": places.city_summary,
    "region_summary": places.region_summary,
    "tag_top20": places.tag_top20,
    "tag_top100": places.tag_top100,
    "city_tag_summary": places.city_tag_summary,
    "price_distribution": places.price_distribution,
    "score_distribution": places.score_distribution,
    "distance_distribution": places.distance_distribution,
    "score_bins": places.score_bins,
    "price_band_stats": places.price_band_stats,
    "score_heat_quadrant": places.score_heat_quadrant,
    "province_tag_leaders": places.province_tag_leaders,
    "filter_options": places.filter_options,
    "canonical_places": places.canonical_places,
    "city_top8": rankings.city_top8,
    "province_top8": rankings.province_top8,
    "hot_top100": rankings.hot_top100,
    "home_hot10": rankings.home_hot10,
    "city_top10": rankings.city_top10,
    "filter_listing": rankings.filter_listing,
    "hot_top20": rankings.hot_top20,
    "free_top20": rankings.free_top20,
    "family_top20": rankings.family_top20,
    "night_top20": rankings.night_top20,
    "value_top20": rankings.value_top20,
    "ranking_bundle": rankings.ranking_bundle,
    "overview_document": rankings.overview_document,
    "geo_preview_table": rankings.geo_preview_table,
    "flow_clean": flow.flow_clean,
    "flow_features": flow.flow_features,
    "flow_time_split": flow.flow_time_split,
    "weather_day_summary": flow.weather_day_summary,
    "holiday_summary": flow.holiday_summary,
    "city_flow_impact_top30": flow.city_flow_impact_top30,
    "overall_impact": flow.overall_impact,
    "city_weekday_weather": flow.city_weekday_weather,
    "series_profile": flow.series_profile,
    "flow_level_thresholds_approx": flow.flow_level_thresholds_approx,
    "city_clusters": flow.city_clusters,
    "future_forecast_7d": forecast.future_forecast_7d,
    "city_forecast": forecast.city_forecast,
    "weekday_profile": forecast.weekday_profile,
    "refine_city_forecast": forecast.refine_city_forecast,
    "peak_city_series": forecast.peak_city_series,
    "city_day_flow_class": forecast.city_day_flow_class,
    "forecast_kpis": forecast.forecast_kpis,
    "flow_model_tuning": flow_model.flow_model_tuning,
    "flow_test_predictions": flow_model.flow_test_predictions,
    "feature_importance": flow_model.feature_importance,
    "interaction_matrix": ratings.interaction_matrix,
    "interaction_counts": ratings.interaction_counts,
    "training_signature": ratings.training_signature,
    "als_recommend_job": ratings.als_recommend_job,
    "als_live_recs": ratings.als_live_recs,
    "als_report": ratings.als_report,
    "user_recommendations": ratings.user_recommendations,
    "tourist_cities": visitors.tourist_cities,
    "age_groups": visitors.age_groups,
    "role_split": visitors.role_split,
    "preference_portrait": visitors.preference_portrait,
    "comment_cities": visitors.comment_cities,
    "comment_totals": visitors.comment_totals,
    "commenters_per_city_approx": visitors.commenters_per_city_approx,
    "user_activity": visitors.user_activity,
    "favorite_places": visitors.favorite_places,
    "comment_thread": visitors.comment_thread,
    "segment_portrait": visitors.segment_portrait,
    "word_cloud": visitors.word_cloud,
    "plans_with_item_count": trips.plans_with_item_count,
    "plan_items_sorted": trips.plan_items_sorted,
    "plan_guide_match": trips.plan_guide_match,
    "budget_profile": trips.budget_profile,
    "comment_profile_stream": folds.comment_profile_stream,
    "favorite_dedup_stream": folds.favorite_dedup_stream,
    "rating_upsert_stream": folds.rating_upsert_stream,
    "comment_daily_stream": folds.comment_daily_stream,
    "flow_city_daily_stream": folds.flow_city_daily_stream,
    "geo_nearest8": search.geo_nearest8,
    "tag_similar8": search.tag_similar8,
    "place_keyword_search": search.place_keyword_search,
    "faceted_search": search.faceted_search,
    "hybrid_recommend": recommend.hybrid_recommend,
    "recommendation_batch": recommend.recommendation_batch,
    "single_algorithm_recommend": recommend.single_algorithm_recommend,
    "als_blend_recommend": recommend.als_blend_recommend,
    "theme_places": search.theme_places,
    "source_row_audit": refresh.source_row_audit,
    "place_validation": refresh.place_validation,
    "poi_result_tables": refresh.poi_result_tables,
    "result_load_typed": refresh.result_load_typed,
    "flow_forecast_job": flow_model.flow_forecast_job,
    "route_planning": routes.route_planning,
    "plan_flatten": routes.plan_flatten,
    "plan_budget_breakdown": routes.plan_budget_breakdown,
    "plan_day_areas": routes.plan_day_areas,
    "city_rollup": rollups.city_rollup,
    "province_rollup": rollups.province_rollup,
    "tag_rollup": rollups.tag_rollup,
    "competition_score": rollups.competition_score,
    "heatmap_points": rollups.heatmap_points,
    "kpi_strip": rollups.kpi_strip,
    "price_hist4": rollups.price_hist4,
    "filter_summary": rollups.filter_summary,
    "cluster_summary": rollups.cluster_summary,
    "region_radar": rollups.region_radar,
    "admin_comments": rollups.admin_comments,
    "user_recent_comments": rollups.user_recent_comments,
    "listing_by_mode": listing.listing_by_mode,
    "unique_picks": listing.unique_picks,
    "scatter_top80": listing.scatter_top80,
    "forecast_peaks": listing.forecast_peaks,
    "city_outlook": listing.city_outlook,
    "location_options": listing.location_options,
    "place_visit_advice": listing.place_visit_advice,
    "search_suggestions": listing.search_suggestions,
    "place_scores": features.place_scores,
    "place_text_features": features.place_text_features,
    "place_topic_fit": features.place_topic_fit,
    "default_recommendations": recommend.default_recommendations,
    "request_places": requests.request_places,
    "request_recommendations": requests.request_recommendations,
    "key_audit": refresh.key_audit,
    "map_export": rankings.map_export,
    "co_visited_places": co_visits.co_visited_places,
    "flow_backtest": backtest.flow_backtest,
    "name_completions": completions.name_completions,
    "account_profiles": accounts.account_profiles,
    "recommendation_gallery": gallery.recommendation_gallery,
    "flow_training_report": flow_model.flow_training_report,
    "flow_anomalies": anomalies.flow_anomalies,
    "plan_documents": documents.plan_documents,
    "recommender_hit_rate": hit_rate.recommender_hit_rate,
    "request_by_algorithm": requests.request_by_algorithm,
}
