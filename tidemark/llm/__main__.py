"""The command line of the corpus jobs: ``python -m tidemark.llm JOB --data FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from tidemark.llm import jobs
from tidemark.session import build_session
from tidemark.sources.tables import write_table

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tidemark.llm", description="Prepare a text corpus for model training."
    )
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder with the corpus tables")
    parser.add_argument("--out", help="folder for the job's files and its 'result'")
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    job_kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result = job(build_session(), args.data, **job_kwargs)
    if args.out:
        result = write_table(result, f"{args.out}/result")
    result.show(args.show)


if __name__ == "__main__":
    main()
