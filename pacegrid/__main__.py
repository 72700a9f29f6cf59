from pacegrid.cli import main

main()
