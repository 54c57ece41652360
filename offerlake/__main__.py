from offerlake.cli import main

main()
