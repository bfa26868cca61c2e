from meterlake.llm.cli import main

main()
