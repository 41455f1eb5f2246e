"""Common given names by gender and script.

No name stands in two lists.  Names that are mostly other words when a capital
follows, such as April, Austin or Virginia, are left out.
"""

from __future__ import annotations

GIVEN_NAMES = {
    ("m", "latin"): """
        James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Anthony Mark Donald Steven Steve Stephen Paul Andrew
        Joshua Kenneth Kevin Brian Bryan George Timothy Ronald Edward Jason Jeffrey Jeff Ryan Jacob Gary Nicholas Nicolas Eric Erik Jonathan Larry
        Justin Scott Brandon Benjamin Samuel Gregory Greg Alexander Frank Patrick Raymond Jack Dennis Jerry Tyler Aaron Adam Nathan Henry Douglas
        Zachary Peter Kyle Noah Ethan Jeremy Walter Christopher Chris Keith Roger Terry Sean Shaun Gerald Carl Harold Dylan Arthur Lawrence Jesse Bruce
        Gabriel Logan Alan Allan Allen Juan Albert Willie Elijah Wayne Randy Vincent Mason Roy Ralph Bobby Russell Bradley Philip Phillip Eugene Liam
        Oliver Lucas Luke Owen Isaac Caleb Connor Evan Ian Colin Craig Derek Duncan Edgar Edwin Elliot Ernest Fred Frederick Gavin Geoffrey Gilbert
        Glenn Graham Harry Harvey Herbert Howard Hugh Hugo Ivan Jake Jamie Jim Jimmy Joe Joel Johnny Julian Kurt Lee Leo Leon Leonard Lewis Louis Lloyd
        Malcolm Marcus Martin Marvin Max Maxwell Mike Mitchell Neil Nigel Norman Oscar Pete Rick Rob Rodney Ross Rupert Sam Sebastian Shane Sidney
        Simon Stanley Stuart Ted Theodore Tim Toby Todd Tom Tony Trevor Troy Victor Warren Wesley Bill Billy Ben Dan Dave Don Doug Ed Ken Matt Nick Ron
        Clarence Cecil Clifford Clive Cody Corey Curtis Damian Darren Dominic Dwayne Earl Floyd Franklin Garrett Gordon Isaiah Jared Jeremiah Jerome
        Levi Lionel Melvin Micah Milton Morris Nathaniel Percy Reginald Rufus Hans Klaus Jürgen Wolfgang Helmut Günter Günther Horst Dieter Manfred Uwe
        Bernd Werner Heinz Karl Stefan Stephan Andreas Matthias Markus Christoph Jens Jörg Sven Torsten Thorsten Ralf Rolf Rainer Reinhard Gerhard Gerd
        Heinrich Hermann Friedrich Fritz Franz Josef Johann Johannes Georg Lukas Felix Jonas Florian Tobias Moritz Niklas Philipp Fabian Dominik Jan
        Kai Lars Lutz Olaf Otto Siegfried Ulrich Udo Volker Wilhelm Detlef Eckhard Erwin Holger Ingo Joachim Konrad Pierre Jacques François Jean Michel
        André Philippe Alain Bernard Christophe Daniele Didier Éric Étienne Fabrice Frédéric Gérard Gilles Guillaume Guy Henri Hervé Jérôme Julien
        Laurent Luc Marc Marcel Mathieu Maxime Nicolás Olivier Pascal Patrice Quentin Raphaël Rémi René Roland Romain Sébastien Serge Stéphane Sylvain
        Théo Thibault Thierry Tristan Vianney Xavier Yann Yves Antoine Arnaud Baptiste Benoît Bertrand Cédric Clément Damien Denis Édouard Emmanuel
        Carlos José Miguel Javier Antonio Manuel Francisco Luis Jesús Ángel Pedro Alejandro Fernando Pablo Jorge Sergio Alberto Rafael Álvaro Adrián
        Diego Raúl Enrique Ramón Vicente Rubén Andrés Joaquín Santiago Eduardo Roberto Ricardo Iván Mario Óscar Ignacio Marcos Gonzalo Guillermo Emilio
        Julio Tomás Agustín Alfonso Alfredo Arturo César Cristóbal Domingo Esteban Felipe Gerardo Gustavo Héctor Hernán Jaime Joan Jordi Lorenzo Mateo
        Mauricio Maximiliano Octavio Rodrigo Salvador Xavi João Paulo Rui Nuno Tiago Gonçalo Duarte Luiz Thiago Vítor Caio Otávio Marcelo Renato Fábio
        Flávio Leandro Márcio Rogério Giovanni Giuseppe Francesco Luca Marco Matteo Alessandro Stefano Paolo Riccardo Davide Simone Federico Luigi
        Vincenzo Salvatore Domenico Angelo Claudio Fabio Filippo Gianluca Giacomo Giorgio Giulio Massimo Maurizio Nicola Pietro Raffaele Tommaso
        Umberto Enrico Edoardo Emanuele Dario Willem Pieter Kees Joost Jeroen Sander Bram Daan Maarten Wouter Ruben Thijs Hendrik Dirk Bart Geert Koen
        Joris Gijs Anders Björn Magnus Mikael Nils Olof Per Gustav Håkan Göran Bengt Lennart Leif Ole Olav Knut Kjell Øyvind Søren Jørgen Niels Henrik
        Jesper Mads Mikkel Rasmus Jukka Juhani Mikko Antti Timo Kari Matti Piotr Krzysztof Andrzej Tomasz Paweł Michał Marcin Jakub Adrian Grzegorz
        Łukasz Zbigniew Jerzy Tadeusz Mateusz Dariusz Mariusz Wojciech Kamil Maciej Jacek Petr Pavel Jiří Jaroslav Zdeněk Miroslav František Václav
        Karel Milan Ladislav Vladimír László István Zoltán Sándor Gábor Ferenc Attila Tamás Balázs Ion Gheorghe Vasile Mihai Andrei Bogdan Radu Florin
        Marko Nikola Goran Dragan Zoran Luka Dejan Željko Mehmet Mustafa Ahmet Ali Hüseyin Hasan İbrahim Murat Emre Burak Kemal Yusuf Mohammed Muhammad
        Mohamed Mohammad Ahmed Omar Hassan Hussein Ibrahim Khalid Abdullah Youssef Karim Tariq Samir Rashid Bilal Hamza Rahul Amit Rajesh Sanjay Vijay
        Suresh Ramesh Anil Sunil Arjun Rohan Vikram Ravi Ajay Deepak Manoj Ashok Arun Prakash Krishna Nikhil Karan Aditya Hiroshi Takashi Kenji Akira
        Satoshi Kazuo Makoto Haruto Yuto Sergei Sergey Dmitry Dmitri Vladimir Nikolai Alexei Mikhail Igor Oleg Yuri Boris Anatoly
    """.split(),
    ("f", "latin"): """
        Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Margaret Lisa Betty Sandra Ashley Kimberly Emily Donna Michelle
        Carol Amanda Melissa Deborah Stephanie Rebecca Laura Sharon Cynthia Kathleen Amy Angela Shirley Brenda Emma Anna Pamela Nicole Samantha
        Katherine Catherine Kathryn Christine Debra Rachel Carolyn Janet Maria Olivia Heather Helen Diane Julie Joyce Evelyn Joanna Victoria Kelly
        Christina Lauren Frances Martha Judith Cheryl Megan Andreia Ann Anne Alice Jeanne Doris Jacqueline Hannah Gloria Teresa Theresa Kathy Sara
        Janice Julia Grace Judy Abigail Sophia Sofia Amber Denise Marilyn Danielle Beverly Isabella Charlotte Natalie Diana Brittany Theodora Kayla
        Alexis Lori Tiffany Madison Ava Mia Chloe Ella Zoe Zoey Lily Lucy Ruby Molly Holly Ellie Poppy Daisy Phoebe Freya Imogen Isla Jasmine Georgina
        Gemma Fiona Eleanor Edith Edna Eileen Elaine Ellen Elsie Erica Erin Esther Ethel Eva Eve Florence Gail Geraldine Gertrude Gillian Gina
        Gwendolyn Harriet Hazel Heidi Hilary Ida Irene Jackie Jane Jenna Jenny Jill Jo Joanne Jodie Josephine Juliet Kate Katie Katrina Kim Kirsten
        Kristen Kristin Kristina Leah Leslie Lillian Lorraine Louise Lucille Lydia Lynn Mabel Madeleine Maggie Marcia Marian Marianne Marjorie Marlene
        Maureen Maxine Melanie Mildred Miranda Miriam Monica Muriel Nadine Naomi Natasha Nina Nora Norma Pauline Peggy Penelope Penny Phyllis Priscilla
        Rhonda Rita Robin Rosa Rosalind Rosemary Roxanne Ruth Sabrina Sally Selena Sheila Sherry Sonia Stella Sue Suzanne Sylvia Tamara Tara Tina Tracy
        Ursula Valerie Vanessa Vera Veronica Vivian Wanda Wendy Wilma Yolanda Yvonne Agnes Alexandra Alicia Alison Annie Antonia Audrey Beatrice
        Bernice Beth Bonnie Bridget Camille Candice Cara Carla Carrie Cecilia Celia Claire Clara Claudia Colleen Connie Cora Courtney Daphne Debbie
        Dorothy Monika Sabine Petra Gabriele Renate Brigitte Ingrid Karin Birgit Ute Heike Silke Anja Katja Katrin Kathrin Kerstin Susanne Martina
        Claudine Angelika Annette Antje Astrid Bärbel Beate Bettina Britta Christa Christiane Cornelia Dagmar Doreen Elfriede Elke Erika Franziska
        Frieda Gisela Greta Gudrun Hannelore Helga Hildegard Ilse Ines Inge Irmgard Jana Johanna Jutta Lena Leonie Lieselotte Lotte Luise Magdalena
        Manuela Margarete Marion Marlies Mathilde Nele Regina Rosemarie Stefanie Svenja Sybille Tanja Ulrike Uta Waltraud Marie Nathalie Françoise
        Isabelle Sylvie Valérie Véronique Céline Sandrine Sophie Aurélie Hélène Amélie Anaïs Agnès Bernadette Brigitta Caroline Cécile Chantal Chloé
        Clémence Colette Corinne Delphine Dominique Élise Élodie Émilie Estelle Eugénie Fabienne Gabrielle Geneviève Ghislaine Inès Jocelyne Juliette
        Justine Laetitia Léa Lucie Madeline Manon Margaux Margot Marguerite Marine Martine Mathilda Mélanie Mireille Monique Nicolette Noémie Océane
        Odette Odile Pascale Paulette Simonne Solange Stéphanie Thérèse Virginie Yvette Zoé María Carmen Isabel Lucía Ana Josefa Dolores Pilar Cristina
        Marta Elena Paula Raquel Rocío Mercedes Rosario Encarnación Silvia Beatriz Nuria Irenea Montserrat Patrícia Inmaculada Ángela Verónica Mónica
        Alba Lorena Julieta Consuelo Esperanza Yolande Sofía Valentina Valeria Daniela Gabriela Camila Mariana Ximena Guadalupe Alejandra Fernanda
        Adriana Catalina Esmeralda Graciela Inés Jimena Leticia Luisa Marisol Paloma Susana Joana Inês Catarina Beatrix Luciana Juliana Larissa Letícia
        Bruna Vitória Conceição Fátima Giulia Chiara Francesca Federica Alessia Elisa Ilaria Valentine Serena Paola Giovanna Rosanna Antonella Lucia
        Caterina Donatella Fabiana Ginevra Giorgia Graziella Ludovica Marina Michela Ornella Raffaella Rossella Simona Vittoria Anneke Marijke Femke
        Sanne Lieke Fleur Saskia Annelies Ilona Maaike Inga Birgitta Elsa Ebba Linnea Maja Frida Ingeborg Solveig Sigrid Astri Mette Hanne Lene Kirsti
        Aino Anneli Päivi Katarzyna Małgorzata Agnieszka Ewa Krystyna Zofia Aleksandra Dorota Jolanta Bożena Grażyna Beata Iwona Danuta Halina Hanna
        Zuzanna Jadwiga Jiřina Jarmila Lenka Kateřina Věra Alena Zuzana Ivana Erzsébet Katalin Zsuzsanna Ágnes Éva Ioana Mihaela Andreea Ileana Milica
        Jelena Dragana Snežana Fatma Ayşe Emine Hatice Zeynep Elif Meryem Özlem Fatima Aisha Khadija Zainab Layla Leila Maryam Amina Noor Yasmin Samira
        Priya Anjali Pooja Neha Sunita Anita Kavita Deepika Lakshmi Meera Nisha Shreya Divya Rekha Yuki Sakura Yoko Keiko Haruka Aiko Natalia Olga
        Tatiana Svetlana Irina Ekaterina Anastasia Ludmila Galina Roberta Andrea
    """.split(),
    ("m", "cyrillic"): """
        Иван Алексей Дмитрий Сергей Андрей Николай Михаил Владимир Александр Евгений Максим Артём Артем Игорь Олег Юрий Виктор Павел Роман Константин
        Денис Антон Илья Кирилл Никита Егор Василий Анатолий Борис Вадим Валерий Виталий Вячеслав Геннадий Георгий Григорий Даниил Данил Степан Тимофей
        Фёдор Федор Пётр Петр Станислав Святослав Ярослав Руслан Ростислав Матвей Марк Лев Леонид Захар Глеб Аркадий Арсений Богдан Валентин Всеволод
        Герман Давид Ефим Игнат Иосиф Макар Мирон Назар Остап Платон Прохор Савелий Семён Семен Тарас Тимур Эдуард Яков Рустам Ринат Марат Ильдар
        Камиль Тарасий Володимир Олександр Сергій Андрій Микола Михайло Дмитро Петро Юрій Ігор Василь Олексій Іван Євген Георги Димитър Стоян Петър
        Тодор Никола Драган Зоран Милан Горан
    """.split(),
    ("f", "cyrillic"): """
        Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Анастасия Юлия Марина Людмила Галина Валентина Надежда Вера Любовь Нина Лариса
        Тамара Оксана Алина Виктория Дарья Ксения Полина Елизавета Александра София Софья Вероника Кристина Яна Алёна Алена Евгения Жанна Зинаида Зоя
        Инна Карина Кира Лидия Лилия Маргарита Милана Наталия Олеся Раиса Римма Роза Снежана Тамила Ульяна Эльвира Эмма Юлиана Ангелина Антонина Арина
        Валерия Варвара Василиса Диана Ева Злата Инга Клавдия Лада Майя Нелли Регина Руслана Серафима Таисия Фаина Эвелина Эльмира Гульнара Айгуль
        Динара Олена Наталія Ірина Тетяна Світлана Юлія Катерина Марія Вікторія Надія Любов Иванка Десислава Гергана Милица Јелена Драгана
    """.split(),
}
