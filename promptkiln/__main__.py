"""Command line: ``python -m promptkiln <command> --sources DIR [--out DIR]``.

Commands
  load      write the source tables of published files into --out; --sources is a JSON file
            that maps tables to labels and paths (see promptkiln.sources.published)
  build     build (or finish building) the stored prompt table in --out
  ingest    normalize newly landed source files (one folder per source) into --out
  export    write every dataset as <dataset>.csv into --out
  recipe    run one recipe (--name) and write its CSV files into --out
  rates     print per-model attack-success and false-refusal rates
  catalog   print the dataset catalog
"""

from __future__ import annotations

import argparse
import json

from promptkiln.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="promptkiln", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["load", "build", "ingest", "export", "recipe", "rates", "catalog"])
    parser.add_argument("--sources", required=True, help="folder with one Parquet table per source")
    parser.add_argument("--out", help="output folder (store, export or recipe files)")
    parser.add_argument("--name", help="recipe name for the recipe command")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.command in ("load", "build", "ingest", "export", "recipe") and not args.out:
        parser.error(f"{args.command} needs --out")
    if args.command == "load":
        from promptkiln.sources.published import load_published
        with open(args.sources, encoding="utf-8") as listing:
            load_published(spark, json.load(listing), args.out)
    elif args.command == "build":
        from promptkiln.plans.store import build_store
        from promptkiln.sources.tables import SourceTables
        print(json.dumps(build_store(spark, SourceTables(spark, args.sources), args.out), indent=1))
    elif args.command == "ingest":
        from promptkiln.plans.store import ingest_sources
        print(json.dumps(ingest_sources(spark, args.sources, args.out), indent=1))
    elif args.command == "export":
        from promptkiln.plans.jobs import export_dataset_files
        export_dataset_files(spark, args.sources, args.out).show(200, truncate=False)
    elif args.command == "recipe":
        from promptkiln.plans.jobs import run_recipe
        run_recipe(spark, args.name, args.sources, args.out).show(200, truncate=False)
    elif args.command == "rates":
        from promptkiln.plans.scoring import failure_rates_by_model
        failure_rates_by_model(spark, args.sources).orderBy("model", "polarity").show(200, truncate=False)
    else:
        from promptkiln.plans.catalog import dataset_catalog
        dataset_catalog(spark, args.sources).orderBy("dataset").show(200, truncate=False)


if __name__ == "__main__":
    main()
