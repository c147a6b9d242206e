from nextpick.cli import main
from nextpick.llm import queries

main(modules=[queries])
