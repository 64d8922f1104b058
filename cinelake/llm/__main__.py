from cinelake.llm.cli import main

main()
