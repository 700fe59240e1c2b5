"""Command line: run one job against given paths.

    python -m shoplake clean --landing /landing/events --clean /lake/clean --quarantine /lake/quarantine
    spark-submit --py-files shoplake.zip shoplake/__main__.py kpi-daily --tables /warehouse --out /serving/kpi

Each job reads and writes only the paths it is given. ``--master`` defaults to
the one ``spark-submit`` sets.
"""

from __future__ import annotations

import argparse
import json
import sys

from shoplake.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shoplake", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, *args: str, help: str) -> argparse.ArgumentParser:
        sp = sub.add_parser(name, help=help)
        for a in args:
            sp.add_argument(f"--{a}", required=True)
        return sp

    job("clean", "landing", "clean", "quarantine", help="profile, flag, quarantine, dedup and fill landed events")
    job("curate", "clean", "catalog-json", "curated", "serving", help="enrich, gate and publish curated tables")
    job("kpi-daily", "tables", "out", help="daily serving KPIs from a warehouse folder")
    job("serving-views", "landing", "tables", "out", "totals", help="daily KPIs through layered SQL views")
    job("curate-csv", "landing", "out", help="strict conversion of landed CSV batches to Parquet")
    job("partition", "tables", "lake", help="write the retail lake partitioned by date and country")
    job("publish", "lake", "out", help="revenue by country and top products as CSV reports")
    job("batch-kpis", "landing", "out", help="four CSV KPI reports from landed CSV batches")
    job("quarantine", "landing", "quarantine", "manifest", help="copy drifted CSV batches into quarantine")
    job("compact", "src", "dst", help="rewrite a small-file table as a few files").add_argument(
        "--target-files", type=int, default=4)
    job("dataset", "landing", "out", help="per-session feature rows from landed events")
    job("train", "dataset", "model", "scored", help="fit and save the purchase model, store the sessions' scores")
    job("score-report", "scored", "out", help="number and mean of the stored scores as a CSV report")
    job("clusters", "dataset", "out", help="group sessions into four behaviour clusters")
    job("basket-rules", "landing", "out", help="association rules between products bought together")
    job("order-kpis", "topic", "minutes", "countries", "checkpoints",
        help="per-minute and per-country order KPIs from a topic copy")
    live = job("live-order-kpis", "servers", "topic", "minutes", "countries", "checkpoints",
               help="the same from a live Kafka topic, until stopped")
    live.add_argument("--starting-offsets", default="earliest", help="where a new checkpoint starts: earliest, latest or JSON")
    live.add_argument("--max-offsets", type=int, help="most messages of one batch; a backlog is worked off in such steps")
    job("order-redeliveries", "topic", "countries", "once", "checkpoints", "out",
        help="orders and revenue per country with and without redeliveries, from a topic copy")
    job("session-windows", "landing", "snapshot", "out", "checkpoint", help="visits cut at half an hour without an event")
    job("forecast-dataset", "tables", "out", help="features known at each session's end and purchases in the next day")
    job("drift-report", "dataset", "out", help="how the forecast dataset's features drift by week, as a CSV report")
    job("kpi-restatements", "tables", "out", help="how late events changed the published daily KPIs")
    job("recommend", "tables", "out", help="ten new products for every visitor")
    job("frequent-paths", "tables", "out", help="steps through the shop that one session in a hundred takes")
    job("demand-forecast", "tables", "out", help="expected units per product and day; prints the error on the last known week")
    job("customer-values", "tables", "out", help="buyers scored by last purchase, purchases and spending")
    job("attribution", "tables", "out", help="purchase revenue by the channels that brought the visitor")
    job("card-rings", "txns", "out", help="card holders connected by the devices in column device")
    job("stream-clean", "landing", "out", "checkpoint", help="streaming cleaning of landed events")
    job("channel-counts", "landing", "out", "checkpoint", help="watermarked channel counts per ten minutes")
    return p


def main(argv: list[str] | None = None, spark=None) -> int:
    """Run one job; a session passed in is used and left running, otherwise one is made and stopped."""
    args = _parser().parse_args(argv)
    owned = spark is None
    if owned:
        spark = build_session(args.master)
    a = vars(args)
    from shoplake.plans import cleaning, lake, serving, sessions
    from shoplake.sources import orders as order_source, tables
    from shoplake.streaming import clickstream, orders

    report: object = None
    if args.job == "clean":
        report = cleaning.run_cleaning(spark, a["landing"], a["clean"], a["quarantine"]).profile
    elif args.job == "curate":
        report = cleaning.run_curation(spark, a["clean"], a["catalog_json"], a["curated"], a["serving"]).gate
    elif args.job == "kpi-daily":
        serving.kpi_daily_from_tables(spark, a["tables"]).write.mode("overwrite").parquet(a["out"])
    elif args.job == "serving-views":
        serving.serving_views_job(spark, a["landing"], tables.product_catalog(spark, a["tables"]), a["out"],
                                  a["totals"])
    elif args.job == "curate-csv":
        lake.curate_retail_csv(spark, a["landing"], a["out"])
    elif args.job == "partition":
        from shoplake.plans.retail import retail_rows_from_table
        lake.partition_retail(retail_rows_from_table(spark, a["tables"]), a["lake"])
    elif args.job == "publish":
        lake.publish_retail_kpis(spark, a["lake"], a["out"])
    elif args.job == "batch-kpis":
        lake.retail_batch_kpis(spark, a["landing"], a["out"])
    elif args.job == "quarantine":
        report = lake.quarantine_drifted(spark, a["landing"], a["quarantine"], a["manifest"]).count()
    elif args.job == "compact":
        from shoplake.operators.lake import compact
        report = compact(spark, a["src"], a["dst"], a["target_files"]).first().asDict()
    elif args.job == "dataset":
        sessions.build_session_dataset(spark, a["landing"], a["out"])
    elif args.job == "train":
        trained = sessions.train_purchase_model(spark, a["dataset"], a["model"], a["scored"])
        report = {"auc_on_training_rows": trained.auc}
    elif args.job == "score-report":
        report = sessions.publish_score_report(spark.read.parquet(a["scored"]), a["out"]).first().asDict()
    elif args.job == "clusters":
        sessions.run_clustering(spark, a["dataset"], a["out"])
    elif args.job == "basket-rules":
        sessions.basket_rules_job(spark, a["landing"]).write.mode("overwrite").parquet(a["out"])
    elif args.job == "order-kpis":
        orders.run_order_kpis(spark, order_source.topic_copy_stream(spark, a["topic"]), a["minutes"],
                              a["countries"], a["checkpoints"])
    elif args.job == "live-order-kpis":
        orders.run_order_kpis(spark, order_source.subscribe(spark, a["servers"], a["topic"], a["starting_offsets"],
                                                            a["max_offsets"]),
                              a["minutes"], a["countries"], a["checkpoints"], available_now=False)
    elif args.job == "order-redeliveries":
        from shoplake.streaming.redeliveries import run_redeliveries
        counts = run_redeliveries(order_source.topic_copy_stream(spark, a["topic"]), a["countries"], a["once"],
                                  a["checkpoints"])
        counts.write.mode("overwrite").parquet(a["out"])
    elif args.job == "session-windows":
        from shoplake.streaming.sessions import run_session_windows
        run_session_windows(spark, a["landing"], a["snapshot"], a["out"], a["checkpoint"])
    elif args.job == "forecast-dataset":
        from shoplake.plans.forecast import build_forecast_dataset
        build_forecast_dataset(spark, a["tables"], a["out"])
    elif args.job == "drift-report":
        from shoplake.plans.forecast import publish_drift_report
        publish_drift_report(spark.read.parquet(a["dataset"]), a["out"])
    elif args.job == "kpi-restatements":
        serving.kpi_restatements_from_tables(spark, a["tables"]).write.mode("overwrite").parquet(a["out"])
    elif args.job == "recommend":
        from shoplake.plans.recommend import publish_recommendations
        publish_recommendations(spark, a["tables"], a["out"])
    elif args.job == "frequent-paths":
        from shoplake.plans.marketing import publish_frequent_paths
        publish_frequent_paths(spark, a["tables"], a["out"])
    elif args.job == "demand-forecast":
        from shoplake.plans.demand import publish_demand_forecast
        report = vars(publish_demand_forecast(spark, a["tables"], a["out"]))
    elif args.job == "customer-values":
        from shoplake.plans.marketing import customer_value_scores
        customer_value_scores(spark, a["tables"]).write.mode("overwrite").parquet(a["out"])
    elif args.job == "attribution":
        from shoplake.plans.marketing import channel_attribution
        channel_attribution(spark, a["tables"]).write.mode("overwrite").parquet(a["out"])
    elif args.job == "card-rings":
        from shoplake.operators.rings import card_rings
        card_rings(spark.read.parquet(a["txns"])).write.mode("overwrite").parquet(a["out"])
    elif args.job == "stream-clean":
        clickstream.run_clean_stream(spark, a["landing"], a["out"], a["checkpoint"])
    elif args.job == "channel-counts":
        clickstream.run_channel_counts(spark, a["landing"], a["out"], a["checkpoint"])
    if report is not None:
        print(json.dumps(report, default=str))
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
