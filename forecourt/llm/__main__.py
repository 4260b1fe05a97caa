"""CLI entry point: `python -m forecourt.llm JOB --data FOLDER`."""

from forecourt.cli import main
from forecourt.llm import jobs

if __name__ == "__main__":
    main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__},
        program="forecourt.llm",
    )
