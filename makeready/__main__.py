from makeready.cli import main

main()
