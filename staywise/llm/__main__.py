"""Run a corpus job from the command line: ``python -m staywise.llm JOB DATA [options]``."""

from staywise import cli
from staywise.llm import jobs

if __name__ == "__main__":
    cli.main(parser=cli.build_parser([jobs], "staywise.llm"))
