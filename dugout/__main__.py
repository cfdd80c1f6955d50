"""Command line: rebuild every table, train and store the model, or predict games.

    python -m dugout build  <raw_tables_dir> <out_dir>
    python -m dugout submit <raw_tables_dir> <submission_dir>
    python -m dugout train <raw_tables_dir> <model_dir>
    python -m dugout predict <raw_tables_dir> <model_dir> <out_dir>

All use the session settings of ``spark-submit`` (or a local session when run directly);
intermediate tables go under ``spark.checkpoint.dir``, which must name shared storage on a cluster.
"""

from __future__ import annotations

import argparse

from dugout.model.prediction import load_model, predict_upcoming, store_model, train_model
from dugout.model.training import win_probability_submission, write_submission
from dugout.plans.build import build_all
from dugout.session import build_session, ensure_checkpoint_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dugout")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="write every base table, feature table, dataset and split")
    build.add_argument("data_dir")
    build.add_argument("out_dir")
    submit = sub.add_parser("submit", help="train the two-stage model and write game_id, win_prob as CSV")
    submit.add_argument("data_dir")
    submit.add_argument("out_dir")
    train = sub.add_parser("train", help="fit the two-stage model on all played games and store it")
    train.add_argument("data_dir")
    train.add_argument("model_dir")
    predict = sub.add_parser("predict", help="score every game still to be played with a stored model")
    predict.add_argument("data_dir")
    predict.add_argument("model_dir")
    predict.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = build_session(app=f"dugout-{args.command}")
    ensure_checkpoint_dir(spark)
    if args.command == "build":
        build_all(spark, args.data_dir, args.out_dir).show(100, truncate=False)
    elif args.command == "train":
        store_model(train_model(spark, args.data_dir), args.model_dir)
    elif args.command == "predict":
        predict_upcoming(spark, args.data_dir, load_model(spark, args.model_dir), args.out_dir).show(100, truncate=False)
    else:
        write_submission(win_probability_submission(spark, args.data_dir), args.out_dir)


if __name__ == "__main__":
    main()
