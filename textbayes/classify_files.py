"""Train on directories of files and classify others, from the shell.

``python -m textbayes.classify_files --train DIR... --test DIR... --out DIR [--class-files PATH...]``
"""

from __future__ import annotations

import argparse

from textbayes.plans.files import train_and_predict_files
from textbayes.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="textbayes.classify_files", description=__doc__)
    parser.add_argument("--train", nargs="+", required=True, help="directories of training files, <label>/<name> below them")
    parser.add_argument("--test", nargs="+", required=True, help="directories of files to classify")
    parser.add_argument("--out", required=True, help="folder for all results; it must not exist")
    parser.add_argument("--class-files", nargs="*", default=[], help="files with all tokens of a class, named after it")
    parser.add_argument("--master", help="Spark master, for example local[*]")
    args = parser.parse_args()
    train_and_predict_files(build_session(args.master), args.train, args.test, args.out, args.class_files)


if __name__ == "__main__":
    main()
