"""Run one corpus query: ``python -m floodmark.llm <query> <data folder> <new output folder>``."""

import argparse
import inspect

from pyspark.sql import SparkSession

from floodmark.llm import queries


def main() -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and name != "read_table"
    }
    parser = argparse.ArgumentParser(prog="floodmark.llm")
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "output", help="write the result to this new folder, as Parquet"
    )
    arguments = parser.parse_args()
    spark = SparkSession.builder.appName(f"floodmark {arguments.query}").getOrCreate()
    queries_by_name[arguments.query](spark, arguments.data_dir).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
