from pacegrid.llm.cli import main

main()
