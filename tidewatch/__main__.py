"""``python -m tidewatch [JOB] --data-dir ... --output ...``"""

from tidewatch.cli import dispatch_job
from tidewatch.jobs.catalog import JOBS


def main() -> None:
    dispatch_job(JOBS, default="account_alerts")


if __name__ == "__main__":
    main()
